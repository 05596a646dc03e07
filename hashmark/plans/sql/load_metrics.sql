SELECT 'stat_rows' AS metric, count(*) AS amount FROM resolve_player_ids
UNION ALL SELECT 'slotted_rows', count(*) FROM slotted_player_stats
UNION ALL SELECT 'unslotted_rows', count(*) FROM resolve_player_ids ANTI JOIN slotted_player_stats USING (stat_seq)
UNION ALL SELECT 'roster_ids', count(*) FROM resolve_player_ids WHERE id_source = 'roster'
UNION ALL SELECT 'surrogate_ids', count(*) FROM resolve_player_ids WHERE id_source = 'surrogate'
UNION ALL SELECT 'fact_groups', count(*) FROM player_game_averages
UNION ALL SELECT 'fact_rows', count(*) FROM player_facts_load
UNION ALL SELECT 'null_player_ids', count(*) FROM player_facts_load WHERE player_id IS NULL
UNION ALL SELECT 'seasons', count(DISTINCT season) FROM player_facts_load
UNION ALL SELECT 'teams', count(DISTINCT team_abbr) FROM player_facts_load
UNION ALL SELECT 'line_rows', count(*) FROM game_lines_load
UNION ALL SELECT 'prop_rows', count(*) FROM player_props_load
