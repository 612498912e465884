-- uses: clean_actions
SELECT action_key, category
FROM (SELECT DISTINCT action_key FROM clean_actions), category_keywords
WHERE len([k FOR k IN keywords IF k <> '' AND contains(action_key, k)]) > 0
