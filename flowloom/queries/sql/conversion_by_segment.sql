-- uses: flows, session_attributes
SELECT grouping(browser_type, country, categorie_beni)::INT AS rolled_up, browser_type, country, categorie_beni,
       count(*) AS n_flussi, count(*) FILTER (max_step >= 6) AS completed, count(DISTINCT user_id) AS users,
       count(*) FILTER (max_step >= 6) / count(*) AS completion_rate, median(duration_s) AS median_duration_s
FROM flows LEFT JOIN session_attributes USING (local_day, session_id)
GROUP BY CUBE (browser_type, country, categorie_beni)
HAVING count(*) > 0
