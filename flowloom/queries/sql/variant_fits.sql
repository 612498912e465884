-- uses: clean_actions, step_catalog
SELECT a.*, v.* EXCLUDE (patterns),
       v.entry_no IN (SELECT min(entry_no) FROM step_catalog GROUP BY step_index) AS is_first_variant
FROM clean_actions a, step_catalog v
WHERE start_time IS NOT NULL AND contains(lower(target_url), url_fragment)
  AND len([p FOR p IN patterns IF folded_name = p OR (NOT match_exact AND contains(folded_name, p))]) > 0
