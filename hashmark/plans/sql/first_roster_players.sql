SELECT player_id, player_name, position AS primary_position, team AS last_team
FROM complete_rosters
WHERE season BETWEEN 2015 AND 2017
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY roster_seq) = 1
