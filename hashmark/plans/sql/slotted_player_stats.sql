SELECT stat_seq, sched_seq, is_home, game_id, s.season, s.week, team, opponent_team AS opponent, time_slot,
       player_name, position, coalesce(rushing_tds, 0) + coalesce(receiving_tds, 0) AS total_touchdowns
FROM clean_stats s
JOIN team_games g ON g.season = s.season AND g.week = s.week AND g.team = s.recent_team
WHERE s.season BETWEEN 2015 AND 2017 AND time_slot <> 'Unknown'
