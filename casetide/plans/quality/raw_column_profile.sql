WITH frequencies AS (
    SELECT column_name, value, count(*) AS uses
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_cases)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT
    column_name,
    ((SELECT count(*) FROM raw_cases) - coalesce(sum(uses), 0))::BIGINT AS null_rows,
    coalesce(sum(uses) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    coalesce(max(uses), 0) AS top_rows
FROM (DESCRIBE raw_cases) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
