WITH entries AS (
    SELECT * REPLACE ([lower(trim(p, $white_space)) FOR p IN patterns IF trim(p, $white_space) <> ''] AS patterns)
    FROM funnel_steps
)
SELECT entry_no, step_index, first(pagina) OVER step AS pagina, first(step_label) OVER step AS step_label, patterns,
       lower(coalesce(target_url, '')) AS url_fragment, coalesce(match_exact, true) AS match_exact,
       first(can_repeat) OVER step AS can_repeat, step_index = min(step_index) OVER () AS is_entry
FROM entries
WHERE len(patterns) > 0
WINDOW step AS (PARTITION BY step_index ORDER BY entry_no)
