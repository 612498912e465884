-- uses: scenario_matches
SELECT * FROM scenario_matches WHERE scenario = 'usual'
