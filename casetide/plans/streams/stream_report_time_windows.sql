WITH windowed AS (
    SELECT estado, date_trunc('minute', reported_at) - to_minutes(unnest(range(5))) AS window_start
    FROM {{described_events}}
    WHERE arrived_at BETWEEN reported_at AND reported_at + INTERVAL 10 MINUTE
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, estado, count(*) AS count
FROM windowed
GROUP BY ALL
