SELECT game_id, season, week, season * 100 + week AS seasonweek, book, NULL::VARCHAR AS player_id, player_name,
       market, line_value, over_odds, under_odds, snapshot_ts AS ts
FROM pair_over_under
JOIN match_events_to_games USING (poll_id, event_id)
JOIN (SELECT DISTINCT poll_id, snapshot_ts FROM event_listings) USING (poll_id)
QUALIFY row_number() OVER (
    PARTITION BY game_id, book, player_name, market, line_value, snapshot_ts ORDER BY fetch_id, book_pos, market_pos) = 1
