-- uses: distinct_actions
WITH filled AS (
    SELECT * REPLACE (coalesce(action_name, '') AS action_name, coalesce(action_type, '') AS action_type,
                      coalesce(target_url, '') AS target_url)
    FROM distinct_actions
    WHERE tagged
)
SELECT *, lower(trim(action_name, $white_space)) AS folded_name,
       CASE WHEN starts_with(folded_name, 'loading of page ') THEN folded_name[17:]
            WHEN starts_with(folded_name, 'loading of ') THEN folded_name[12:]
            ELSE folded_name END AS bare_name,
       rtrim(trim(replace(split_part(bare_name, '?', 1), '//', '/'), $white_space), '/') AS action_key,
       coalesce(request_error_count, 0) + coalesce(javascript_error_count, 0) AS errors,
       row_number() OVER (ORDER BY $action_order) AS place
FROM filled
