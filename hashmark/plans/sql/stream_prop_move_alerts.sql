SELECT game_id, book, player_name, market, ts, lag(ts) OVER offer AS previous_ts, line_value,
       lag(line_value) OVER offer AS previous_line
FROM prop_main_lines
WINDOW offer AS (PARTITION BY game_id, book, player_name, market ORDER BY ts)
QUALIFY line_value <> previous_line AND 10 * abs(line_value - previous_line) >= abs(previous_line)
