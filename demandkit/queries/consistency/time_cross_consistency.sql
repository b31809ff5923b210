SELECT * FROM ${missing_share_gate} UNION ALL BY NAME SELECT * FROM ${sparse_keys}
