-- uses: api_answers
WITH texts AS (
    SELECT names, json_extract_string(unnest(value_rows), '$[*]') AS cells FROM api_answers WHERE verdict = 'complete'
),
typed AS (
    SELECT *, [try_cast(trunc(try_cast(trim(c) AS DECIMAL(38, 18))) AS BIGINT) FOR c IN cells] AS numbers FROM texts
)
SELECT DISTINCT
    cells[list_position(names, 'sessionId')] AS session_id,
    cells[list_position(names, 'userId')] AS user_id,
    cells[list_position(names, 'name')] AS action_name,
    numbers[list_position(names, 'startTime')] AS start_time,
    numbers[list_position(names, 'endTime')] AS end_time,
    cells[list_position(names, 'type')] AS action_type,
    numbers[list_position(names, 'duration')] AS duration,
    numbers[list_position(names, 'frontendTime')] AS frontend_time,
    numbers[list_position(names, 'networkTime')] AS network_time,
    numbers[list_position(names, 'serverTime')] AS server_time,
    cells[list_position(names, 'targetUrl')] AS target_url,
    numbers[list_position(names, 'requestErrorCount')] AS request_error_count,
    numbers[list_position(names, 'javascriptErrorCount')] AS javascript_error_count,
    cells[list_position(names, 'apdex')] AS apdex,
    numbers[list_position(names, 'visuallyCompleteTime')] AS visually_complete_time,
    numbers[list_position(names, 'domInteractiveTime')] AS dom_interactive_time,
    numbers[list_position(names, 'sessionActionCount')] AS session_action_count,
    numbers[list_position(names, 'sessionTotalErrors')] AS session_total_errors,
    numbers[list_position(names, 'sessionDuration')] AS session_duration,
    lower(trim(cells[list_position(names, 'bounce')], $white_space)) IN ('1', 'true', 'yes') AS bounce,
    cells[list_position(names, 'browserType')] AS browser_type,
    cells[list_position(names, 'country')] AS country,
    cells[list_position(names, 'city')] AS city
FROM typed
