-- uses: event_targets
SELECT local_day, target, count(*) AS events, count(elapsed) AS reached, median(elapsed) AS median_elapsed,
       quantile_cont(elapsed, 0.9) AS p90_elapsed, quantile_cont(elapsed, 0.95) AS p95_elapsed,
       avg((page ->> 'machineSeconds')::DOUBLE) FILTER (elapsed IS NOT NULL) AS mean_machine,
       avg((page ->> 'userSeconds')::DOUBLE) FILTER (elapsed IS NOT NULL) AS mean_user
FROM event_targets
GROUP BY local_day, target
