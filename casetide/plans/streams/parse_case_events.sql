SELECT * EXCLUDE (arrived_at), arrived_at AS processing_timestamp FROM {{case_events}}
