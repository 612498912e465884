-- uses: flow_event_headers, flow_event_steps, target_page_metrics
WITH steps AS (
    SELECT 'f:' || flusso_id AS event_id, list(step_index ORDER BY step_index) AS step_indexes,
           sum(action_count)::BIGINT AS n_step_actions
    FROM flow_event_steps
    GROUP BY flusso_id
),
targets AS (
    SELECT 'f:' || flusso_id AS event_id, list(target) AS reached,
           max(elapsed_seconds) FILTER (target = 'salva') AS salva_elapsed,
           max(elapsed_seconds) FILTER (target = 'stampa') AS stampa_elapsed,
           max(elapsed_seconds) FILTER (target = 'firma') AS firma_elapsed
    FROM target_page_metrics
    GROUP BY flusso_id
)
SELECT event_id,
       list_sort(list_distinct([
           'eventId', 'version', 'flussoId', 'userId', 'day', 'blockStartTime', 'sessionIds', 'categories',
           'nOccurrences', 'nUniqueActions', 'nSteps', 'maxStep', 'activeSeconds', 'completed', 'abandoned',
           'requestErrors', 'javascriptErrors', 'totalErrors', 'hasError', 'steps',
           if(browser_type IS NULL, NULL, 'browserType'), if(country IS NULL, NULL, 'country'),
           if(city IS NULL, NULL, 'city'), if(bounce IS NULL, NULL, 'bounce')
       ] || if(block_end_time IS NULL, [], ['blockEndTime', 'durationSeconds', 'deadTimeSeconds'])
         || coalesce(reached, []))) AS field_names,
       step_indexes, n_step_actions, salva_elapsed, stampa_elapsed, firma_elapsed
FROM flow_event_headers JOIN steps USING (event_id) LEFT JOIN targets USING (event_id)
