WITH mentions AS (
    SELECT 'stored_facts.player_id' AS checked_column, 'player' AS kind, player_id AS missing_value FROM stored_facts
    UNION ALL SELECT 'stored_facts.team_abbr', 'team', team_abbr FROM stored_facts
    UNION ALL SELECT 'stored_facts.opponent_abbr', 'team', opponent_abbr FROM stored_facts
    UNION ALL SELECT 'stored_players.last_team', 'team', last_team FROM stored_players WHERE last_team IS NOT NULL
    UNION ALL SELECT 'stored_facts.game_id', 'game', game_id FROM stored_facts
    UNION ALL SELECT 'stored_lines.game_id', 'game', game_id FROM stored_lines
    UNION ALL SELECT 'stored_props.game_id', 'game', game_id FROM stored_props
), known AS (
    SELECT 'player' AS kind, player_id AS missing_value FROM stored_players
    UNION ALL SELECT 'team', team_abbr FROM team_desc
    UNION ALL SELECT 'game', game_id FROM game_calendar
)
SELECT checked_column, missing_value, count(*) AS row_count
FROM mentions
ANTI JOIN known USING (kind, missing_value)
GROUP BY ALL
