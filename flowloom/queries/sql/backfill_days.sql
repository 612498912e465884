-- uses: shippable_days
SELECT local_day, 'kept' AS origin, n_flussi FROM ship_ledger
UNION ALL
SELECT local_day, 'shipped', n_events
FROM shippable_days ANTI JOIN ship_ledger USING (local_day)
QUALIFY NOT bool_or(fetch_status = 'incomplete') OVER (ORDER BY local_day)
