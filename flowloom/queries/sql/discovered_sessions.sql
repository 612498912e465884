-- uses: delivered_rows
SELECT DISTINCT local_day, session_id
FROM delivered_rows
WHERE start_time IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
  AND (starts_with(action_name, '/cover/new') OR starts_with(action_name, 'loading of page /cover/new')
       OR starts_with(action_name, 'Loading of page /Cover/New'))
