SELECT *, TIMESTAMP '2017-12-20' AS load_ts FROM player_facts_load
