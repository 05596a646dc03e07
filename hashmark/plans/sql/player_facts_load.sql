SELECT *, CASE WHEN position = 'DEF' THEN interceptions_avg END AS def_interceptions_avg,
       1 AS games_played, '2015–2017' AS season_range, false AS current_roster_only
FROM player_game_averages
QUALIFY player_name = max(player_name) OVER (
    PARTITION BY game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position)
