SELECT game_id, book, count(*) AS quotes, count(*) FILTER (spread_change <> 0) AS moves,
       arg_min(spread_close, line_timestamp) AS first_spread, arg_max(spread_close, line_timestamp) AS last_spread,
       min(spread_close) AS low_spread, max(spread_close) AS high_spread,
       coalesce(max(abs(spread_change)), 0) AS largest_move,
       coalesce(sum(spread_close * stood_for) / sum(stood_for), min(spread_close)) AS weighted_spread
FROM spread_steps
GROUP BY ALL
