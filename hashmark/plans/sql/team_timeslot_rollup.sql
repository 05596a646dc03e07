SELECT (3 - grouping(season) - grouping(team_abbr) - grouping(time_slot))::INTEGER AS depth, season, team_abbr, time_slot,
       count(DISTINCT game_id) AS games, count(DISTINCT player_id) AS players, sum(yards) AS yards,
       sum(coalesce(total_touchdowns_avg, 0)) AS touchdowns
FROM clean_facts
GROUP BY ROLLUP (season, team_abbr, time_slot)
HAVING count(*) > 0
