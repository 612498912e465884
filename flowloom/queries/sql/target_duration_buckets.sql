-- uses: event_targets
WITH listed AS (SELECT *, list_distinct(json_extract_string(event, '$.categories[*]')) AS entries FROM event_targets),
counted AS (
    SELECT target, unnest(if(len(entries) > 0, entries, ['Altro'])) AS category,
           len([edge FOR edge IN [2, 5, 15, 30, 60, 120, 300] IF edge <= elapsed]) AS found
    FROM listed
    WHERE elapsed IS NOT NULL
)
SELECT target, category, bucket::INT AS bucket, count(*) FILTER (found = bucket) AS events, events / count(*) AS share
FROM counted, range(8) AS buckets (bucket)
GROUP BY target, category, bucket
