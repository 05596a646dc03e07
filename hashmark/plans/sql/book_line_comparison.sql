SELECT game_id, book, count(*) OVER game AS books, consensus_spread, consensus_total,
       spread_close - consensus_spread AS spread_gap, total_close - consensus_total AS total_gap,
       coalesce(@comparable(home_moneyline) = max(@comparable(home_moneyline)) OVER game, false) AS best_home,
       coalesce(@comparable(away_moneyline) = max(@comparable(away_moneyline)) OVER game, false) AS best_away
FROM closing_lines
JOIN game_consensus USING (game_id)
WINDOW game AS (PARTITION BY game_id)
