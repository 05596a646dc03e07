SELECT 'dim_vegas_lines' AS table_name, season, is_new, total_close AS amount
FROM (
    SELECT *, false AS is_new FROM stored_lines
    UNION ALL BY NAME SELECT *, true AS is_new FROM game_lines_load
)
QUALIFY is_new = min(is_new) OVER (PARTITION BY game_id, book, line_timestamp)
UNION ALL
SELECT 'fact_player_prop_lines', season, is_new, line_value
FROM (
    SELECT *, false AS is_new FROM stored_props
    UNION ALL BY NAME SELECT *, true AS is_new FROM player_props_load
)
QUALIFY is_new = min(is_new) OVER (PARTITION BY game_id, book, player_name, market, line_value, ts)
