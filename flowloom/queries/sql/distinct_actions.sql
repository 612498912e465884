-- uses: delivered_rows
SELECT $source_columns, local_day, settles_at, tagged, min(arrived_at) AS first_arrival, count(*) AS copies
FROM delivered_rows
GROUP BY ALL
