SELECT sched_seq, game_id, season, week, kickoff, time_slot, is_home, team,
       if(is_home, away_team, home_team) AS opponent, margin
FROM team_games
