-- uses: hourly_flow_counts
SELECT * FROM hourly_flow_counts
