WITH lines AS (
    SELECT
        *,
        line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
        max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_id) AS header,
        [
            field FOR field IN [fields[8], fields[9], fields[22]]
            IF field IS NOT NULL
                AND try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) IS NULL
        ] AS bad_integers
    FROM {{split_lines}}
)
SELECT
    file_id,
    bool_or(
        line_no = 1 AND [lower(field) FOR field IN fields]
            IS NOT DISTINCT FROM (SELECT list(column_name) FROM (DESCRIBE raw_cases))
    ) AS header_ok,
    count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < 23) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > 23) AS long_lines,
    count(*) FILTER (is_data AND len(bad_integers) > 0) AS bad_integer_lines,
    count(*) FILTER (is_data AND line_text = header) AS repeated_headers
FROM lines
GROUP BY file_id
