-- Every archived line with its fields, unquoted, and null where they are empty.
SELECT *, [
    nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM case_file_lines
