SELECT season, time_slot, count(*) AS games, count(*) FILTER (points > consensus_total) AS overs,
       count(*) FILTER (points < consensus_total) AS unders, count(*) FILTER (points = consensus_total) AS pushes,
       avg(points) AS mean_points, avg(consensus_total) AS mean_total, overs / nullif(overs + unders, 0) AS over_rate
FROM (SELECT *, home_score + away_score AS points FROM latest_games)
JOIN game_consensus USING (game_id)
WHERE points IS NOT NULL AND consensus_total IS NOT NULL
GROUP BY season, time_slot
