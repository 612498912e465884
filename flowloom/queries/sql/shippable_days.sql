-- Per day of the reporting period, what shipping it from the delivered actions would send.
-- uses: day_fetch_status, distinct_actions, flows
WITH actions AS (SELECT local_day, count(*) AS n_actions FROM distinct_actions GROUP BY local_day),
events AS (SELECT local_day, count(*) AS n_events FROM flows GROUP BY local_day),
state AS (SELECT max(last_settled_day) AS watermark FROM ship_watermark)
SELECT local_day, status AS fetch_status, watermark,
       local_day BETWEEN coalesce(watermark + 1, DATE '2026-10-31') AND DATE '2026-10-31' AS pending,
       if(status = 'empty', 0, coalesce(n_actions, 0)) AS n_actions,
       if(status = 'empty', 0, coalesce(n_events, 0)) AS n_events
FROM day_fetch_status LEFT JOIN actions USING (local_day) LEFT JOIN events USING (local_day), state
