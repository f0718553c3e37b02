-- Every archived message with its payload as JSON, or null. NaN and Infinity are not JSON.
SELECT *, CASE
    WHEN NOT regexp_matches(
        regexp_replace(try(decode(payload)), '"(?:[^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf'
    ) THEN try(decode(payload)::JSON)
END AS body
FROM case_messages
