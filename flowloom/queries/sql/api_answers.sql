WITH parsed AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc FROM api_pages),
shaped AS (
    SELECT *, json_extract_string(doc, '$.columnNames[*]') AS names, json_extract(doc, '$.values[*]') AS value_rows,
           json_type(doc, '$.columnNames') = 'ARRAY' AND json_type(doc, '$.values') = 'ARRAY' AS has_arrays
    FROM parsed
),
checked AS (
    SELECT *, has_arrays
           AND len([r FOR r IN value_rows IF json_type(r) <> 'ARRAY' OR json_array_length(r) <> len(names)]) = 0
           AS is_table,
           list_sort([n FOR n IN ['userId', 'sessionId', 'name', 'type', 'targetUrl', 'startTime', 'endTime',
                'duration',
                                  'frontendTime', 'networkTime', 'serverTime']
                                  IF NOT list_contains(names, n)]) AS lacking
    FROM shaped
)
SELECT *, CASE WHEN is_table THEN len(value_rows) END AS n_rows, CASE WHEN is_table THEN lacking END AS missing_names,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN is_table IS NOT TRUE THEN 'malformed'
            WHEN try_cast(json_extract(doc, '$.extrapolationLevel')::VARCHAR AS DOUBLE) IS DISTINCT FROM 1
            THEN 'sampled'
            WHEN len(value_rows) >= page_size THEN 'truncated'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'complete' END AS verdict
FROM checked
