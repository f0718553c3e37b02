WITH facts AS (
    SELECT
        topic_partition,
        date_trunc('hour', arrived_at) AS hour_start,
        topic_offset - 1
            - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS gap,
        octet_length(payload) AS bytes,
        is_empty,
        epoch_us(arrived_at) - epoch_us(reported_at) AS lag_us
    FROM {{described_events}}
    JOIN case_messages USING (topic_partition, topic_offset, arrived_at)
)
SELECT
    topic_partition,
    hour_start,
    count(*) AS messages,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (is_empty) AS empty_events,
    count(*) FILTER (lag_us > 600e6) AS late_messages,
    floor(max(lag_us) / 1000)::BIGINT AS max_lag_ms
FROM facts
GROUP BY ALL
