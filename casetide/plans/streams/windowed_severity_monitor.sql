WITH windowed AS (
    SELECT estado, date_trunc('minute', arrived_at) - to_minutes(unnest(range(5))) AS window_start
    FROM {{case_events}}
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, estado, count(*) AS count
FROM windowed
GROUP BY ALL
