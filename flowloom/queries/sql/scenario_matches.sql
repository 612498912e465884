-- The matches of each scenario in which flows are built: from all actions as usual or across days, with first
-- variants only, and from only the actions that came on time, were extracted or are being investigated.
-- uses: variant_fits, discovered_sessions, session_windows
WITH fits AS (
    SELECT *, 'usual' AS scenario, local_day AS scope FROM variant_fits
    UNION ALL SELECT *, 'across_days', NULL FROM variant_fits
    UNION ALL SELECT *, 'first_variants', local_day FROM variant_fits WHERE is_first_variant
    UNION ALL SELECT *, 'on_time', local_day FROM variant_fits WHERE first_arrival < settles_at
    UNION ALL SELECT *, 'extracted', local_day
    FROM variant_fits SEMI JOIN discovered_sessions USING (local_day, session_id)
    UNION ALL
    SELECT variant_fits.*, 'investigated', NULL
    FROM variant_fits JOIN session_windows USING (session_id)
    WHERE start_time >= window_start AND start_time < window_end
)
SELECT *
FROM fits
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY scenario, place, step_index)
    AND NOT (is_entry AND bool_or(NOT is_entry AND url_fragment <> '') OVER (PARTITION BY scenario, place))
