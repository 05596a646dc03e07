SELECT game_id, book, kickoff, line_timestamp, spread_close, total_close, home_moneyline, away_moneyline,
       count(*) OVER history AS quotes
FROM clean_lines
JOIN latest_games USING (game_id)
WHERE line_timestamp <= kickoff
WINDOW history AS (PARTITION BY game_id, book)
QUALIFY line_timestamp = max(line_timestamp) OVER history
