SELECT * EXCLUDE (step)
FROM (
    SELECT *, 0 AS step FROM stored_players
    UNION ALL SELECT *, 1 FROM latest_player_snapshot
    UNION ALL SELECT *, 2 FROM first_roster_players
)
QUALIFY step = max(step) OVER (PARTITION BY player_id)
