WITH listed AS (
    SELECT player_id, player_name, position AS primary_position, team AS last_team
    FROM rosters
    WHERE season = 2017 AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY roster_seq DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * FROM stored_players ANTI JOIN listed USING (player_id)
