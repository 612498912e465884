-- uses: api_answers
WITH ranges AS (
    SELECT fetch_id, count(*) AS requests, count(*) FILTER (verdict = 'complete') AS complete_pages,
           min(range_start_ms) AS low, max(range_end_ms) AS high
    FROM api_answers
    GROUP BY fetch_id
),
windows AS (
    SELECT fetch_id, low, greatest(start_ms, low) AS since, least(end_ms, high) AS until
    FROM api_answers JOIN ranges USING (fetch_id)
    WHERE verdict = 'complete' AND since < until
    UNION ALL
    SELECT fetch_id, low, high, high FROM ranges
),
gaps AS (
    SELECT fetch_id, since AS gap_end, coalesce(max(until) OVER earlier, low) AS gap_start
    FROM windows
    WINDOW earlier AS (PARTITION BY fetch_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY gap_start < gap_end
)
SELECT fetch_id, requests, complete_pages,
       (greatest(high - low, 0) - coalesce(sum(gap_end - gap_start), 0))::BIGINT AS covered_ms,
       count(gap_start) AS n_gaps, min(gap_start) AS resume_from_ms
FROM ranges LEFT JOIN gaps USING (fetch_id)
GROUP BY fetch_id, requests, complete_pages, low, high
