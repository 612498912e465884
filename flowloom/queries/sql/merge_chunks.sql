SELECT $source_columns FROM raw_actions UNION SELECT $source_columns FROM staged_actions
