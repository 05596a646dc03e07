SELECT game_id, book, line_timestamp, spread_close, spread_close - lag(spread_close) OVER history AS spread_change,
       epoch_us(lead(line_timestamp) OVER history) - epoch_us(line_timestamp) AS stood_for
FROM clean_lines
WHERE spread_close IS NOT NULL
WINDOW history AS (PARTITION BY game_id, book ORDER BY line_timestamp)
