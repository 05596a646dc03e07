SELECT f.* REPLACE (coalesce(m.player_id, f.player_id) AS player_id)
FROM stored_facts f
LEFT JOIN roster_identity_map m
    ON m.identity_key = CASE WHEN starts_with(f.player_id, 'legacy_')
                             THEN @folded(player_name) || '|' || team_abbr || '|' || position END
QUALIFY row_number() OVER (
    PARTITION BY game_id, season, week, team_abbr, opponent_abbr, time_slot, coalesce(m.player_id, f.player_id), position
    ORDER BY coalesce(m.player_id <> f.player_id, false), f.player_id) = 1
