-- uses: assignments, key_categories
WITH touched AS (SELECT DISTINCT flusso_id, category, 1 AS flag FROM assignments JOIN key_categories USING (action_key))
SELECT flusso_id, category, coalesce(flag, 0) AS flag
FROM (SELECT DISTINCT flusso_id, category FROM assignments, category_keywords)
LEFT JOIN touched USING (flusso_id, category)
