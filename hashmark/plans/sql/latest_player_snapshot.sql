SELECT player_id, coalesce(player_name, 'Unknown') AS player_name, position AS primary_position, team AS last_team
FROM identified_stats
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC, stat_seq DESC) = 1
