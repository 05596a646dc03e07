SELECT game_id, f.season, f.week, f.team_abbr, opponent_abbr, f.time_slot, player_id, position, p.player_name,
       primary_position, t.team_name, o.team_name AS opponent_name,
       CASE f.team_abbr WHEN home_team THEN true WHEN away_team THEN false END AS is_home,
       CASE is_home WHEN true THEN home_score - away_score WHEN false THEN away_score - home_score END AS team_margin,
       yards,
       CASE is_home WHEN true THEN consensus_spread WHEN false THEN -consensus_spread END AS team_spread,
       consensus_total AS closing_total
FROM clean_facts f
LEFT JOIN stored_players p USING (player_id)
LEFT JOIN latest_games USING (game_id)
LEFT JOIN game_consensus USING (game_id)
LEFT JOIN team_dimension t ON t.team_abbr = f.team_abbr
LEFT JOIN team_dimension o ON o.team_abbr = f.opponent_abbr
