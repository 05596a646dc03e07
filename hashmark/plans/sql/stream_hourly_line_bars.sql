SELECT game_id, book, timezone('UTC', date_trunc('hour', timezone('UTC', line_timestamp))) AS hour_start,
       count(*) AS quotes, arg_min(spread_close, line_timestamp) AS first_spread, max(spread_close) AS high_spread,
       min(spread_close) AS low_spread, arg_max(spread_close, line_timestamp) AS last_spread
FROM clean_lines
WHERE spread_close IS NOT NULL
GROUP BY ALL
