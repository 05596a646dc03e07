WITH facts AS (
    SELECT *
    FROM (
        SELECT *, false AS is_new FROM stored_facts
        UNION ALL BY NAME SELECT *, true AS is_new FROM player_facts_load
    )
    QUALIFY is_new = min(is_new) OVER (PARTITION BY game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position)
), repaired AS (
    SELECT f.*
    FROM facts f
    LEFT JOIN roster_identity_map m
        ON m.identity_key = CASE WHEN starts_with(f.player_id, 'legacy_')
                                 THEN @folded(player_name) || '|' || team_abbr || '|' || position END
    QUALIFY row_number() OVER (
        PARTITION BY game_id, season, week, team_abbr, opponent_abbr, time_slot, coalesce(m.player_id, f.player_id), position
        ORDER BY coalesce(m.player_id <> f.player_id, false), f.player_id) = 1
), players AS (
    SELECT player_id FROM stored_players
    UNION SELECT player_id FROM identified_stats
    UNION SELECT player_id FROM first_roster_players
), history AS (
    SELECT 'fact_player_timeslot' AS table_name, season, is_new, receiving_yards_avg AS amount FROM repaired
    UNION ALL SELECT * FROM appended_quotes
)
SELECT table_name, season, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
       coalesce(sum(@present(amount)), 0) AS check_sum
FROM history
GROUP BY ALL
UNION ALL BY NAME
SELECT table_name, count(*) AS row_count
FROM (SELECT table_name FROM reference_dimensions_load UNION ALL SELECT 'dim_player' FROM players)
GROUP BY ALL
