WITH fields AS (
    SELECT trim(trim(trim(split_part(line_text, ',', 1), $white_space), '"'), '''') AS session_id, line_id
    FROM session_id_lines
    UNION ALL
    SELECT 'CALLED-IN-0', NULL
)
SELECT session_id, count(line_id) AS mentions, min(line_id) AS first_line_id
FROM fields
WHERE session_id <> '' AND NOT starts_with(session_id, '#')
  AND lower(session_id) NOT IN ('sessionid', 'session_id', 'id', 'usersessionid')
GROUP BY session_id
