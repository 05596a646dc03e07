SELECT a.market AS market_a, b.market AS market_b, count(*) AS pairs,
       count(*) FILTER (a.outcome = 'over') AS a_overs, count(*) FILTER (b.outcome = 'over') AS b_overs,
       count(*) FILTER (a.outcome = 'over' AND b.outcome = 'over') AS both_overs,
       both_overs * pairs / nullif(a_overs * b_overs, 0) AS lift
FROM prop_results a
JOIN prop_results b USING (game_id, book, team_abbr)
WHERE a.player_id <> b.player_id AND a.outcome IN ('over', 'under') AND b.outcome IN ('over', 'under')
GROUP BY a.market, b.market
