-- uses: matches
SELECT (start_time // 900000 - back) * 900000 AS window_start, step_index, count(*) AS actions,
       count(*) FILTER (errors > 0) AS with_errors, avg(server_time::DOUBLE) AS mean_server_ms,
       with_errors >= 3 AND 5 * with_errors >= actions AS alert
FROM matches, range(4) AS quarters (back)
WHERE epoch_us(first_arrival) < (start_time + 6 * 3600000) * 1000
GROUP BY window_start, step_index
