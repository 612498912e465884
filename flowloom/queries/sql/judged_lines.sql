WITH parsed AS (SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM collector_lines)
SELECT *, json_extract(doc, '$.event') AS event,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(event, '$.eventId') = 'VARCHAR' AND json_type(event, '$.version') IN ('BIGINT', 'UBIGINT')
             AND regexp_full_match(event ->> '$.day', '\d{4}-\d{2}-\d{2}')
             AND try_cast(event ->> '$.day' AS DATE) >= DATE '0001-01-01'
            THEN 'valid'
            ELSE 'invalid' END AS verdict
FROM parsed
