SELECT game_id, book, count(*) AS quotes, max(line_timestamp) AS last_quote_ts,
       arg_max(COLUMNS('^(spread_close|total_close|.*_moneyline)$'), line_timestamp) AS '\1'
FROM clean_lines
GROUP BY game_id, book
