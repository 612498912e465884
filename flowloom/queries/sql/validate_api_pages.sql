-- uses: api_answers
SELECT page_id, fetch_id, verdict, n_rows, missing_names FROM api_answers
