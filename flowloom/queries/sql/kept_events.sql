-- uses: valid_lines
SELECT * FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, receipt_id DESC) = 1
