SELECT game_id, median(spread_close) AS consensus_spread, median(total_close) AS consensus_total
FROM closing_lines
GROUP BY game_id
