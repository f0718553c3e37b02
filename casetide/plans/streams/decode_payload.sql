SELECT topic_partition, topic_offset, arrived_at, decode(payload) AS payload FROM case_messages
