SELECT * EXCLUDE (step)
FROM (SELECT *, 0 AS step FROM stored_props UNION ALL BY NAME SELECT *, 1 AS step FROM stamped_props)
QUALIFY step = min(step) OVER (PARTITION BY game_id, book, player_name, market, line_value, ts)
