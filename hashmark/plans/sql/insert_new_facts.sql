SELECT * FROM stored_facts
UNION ALL BY NAME
SELECT * FROM stamped_facts
ANTI JOIN stored_facts USING (game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position)
