-- uses: clean_actions
SELECT local_day, session_id, nullif(trim(any_value(browser_type ORDER BY place), $white_space), '') AS browser_type,
       nullif(trim(any_value(country ORDER BY place), $white_space), '') AS country,
       nullif(trim(any_value(city ORDER BY place), $white_space), '') AS city,
       any_value(bounce ORDER BY place) AS bounce
FROM clean_actions
WHERE start_time IS NOT NULL AND session_id IS NOT NULL
GROUP BY local_day, session_id
