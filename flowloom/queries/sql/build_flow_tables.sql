-- uses: flow_features
SELECT * FROM flow_features
