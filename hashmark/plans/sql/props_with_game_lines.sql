SELECT p.game_id, p.book, player_name, market, line_value, ts, line_timestamp, spread_close, total_close
FROM clean_props p
ASOF LEFT JOIN clean_lines l ON p.game_id = l.game_id AND p.book = l.book AND p.ts >= l.line_timestamp
