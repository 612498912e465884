-- uses: action_metrics_report
SELECT group_name AS action_type, * EXCLUDE (section, group_name) FROM action_metrics_report
WHERE section = 'by_action_type'
