SELECT game_id, season, week, team AS team_abbr, opponent AS opponent_abbr, time_slot, player_id, player_name, position,
       avg(COLUMNS('^(.*_yards|.*_tds|interceptions|attempts|completions|carries|receptions|sacks)$')) AS '\1_avg',
       avg(fumbles_recovered) AS fumbles_recovered_avg, avg(total_touchdowns) AS total_touchdowns_avg
FROM identified_stats
WHERE opponent IS NOT NULL AND player_name IS NOT NULL AND position IS NOT NULL
GROUP BY ALL
