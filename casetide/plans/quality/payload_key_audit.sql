WITH documents AS MATERIALIZED (
    SELECT arrived_at, body, json_keys(body) AS keys FROM {{json_payloads}}
),
entries AS (
    SELECT arrived_at, body, unnest(
        CASE WHEN len(keys) > 0 AND len(keys) = list_unique(keys) THEN keys ELSE [NULL] END
    ) AS key
    FROM documents
),
typed AS (
    SELECT arrived_at, key, json_type(body -> key) AS kind, CASE
        WHEN kind LIKE '%BIGINT' AND try_cast(body ->> key AS INTEGER) IS NOT NULL THEN 'integer'
        WHEN kind LIKE '%BIGINT' OR kind = 'DOUBLE' THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type
    FROM entries
),
fields AS (
    SELECT column_name AS field, column_type = 'INTEGER' AS is_integer
    FROM (DESCRIBE FROM {{cases_to_events}})
)
SELECT
    key,
    json_type,
    count(*) AS messages,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival,
    CASE
        WHEN key IS NULL THEN 'no_keys'
        WHEN field IS NULL THEN 'unknown_key'
        WHEN field <> key THEN 'wrong_case'
        WHEN json_type IN ('null', if(is_integer, 'integer', 'string')) THEN 'ok'
        WHEN is_integer THEN 'value_lost'
        ELSE 'read_as_text'
    END AS verdict
FROM typed LEFT JOIN fields ON field = lower(key)
GROUP BY ALL
