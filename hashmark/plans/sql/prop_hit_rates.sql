SELECT player_id, market, time_slot, count(DISTINCT game_id) AS games, count(*) FILTER (outcome = 'over') AS overs,
       count(*) FILTER (outcome = 'under') AS unders, count(*) FILTER (outcome = 'push') AS pushes,
       overs / nullif(overs + unders, 0) AS over_rate, avg(line_value) AS mean_line, avg(actual) AS mean_actual
FROM prop_results
WHERE outcome <> 'void'
GROUP BY GROUPING SETS ((player_id, market, time_slot), (player_id, market))
