SELECT fetch_id, poll_id, event_id, book_pos, book, market_pos, market, player_name, line_value,
       try_cast(round(last(price ORDER BY outcome_pos) FILTER (is_over)) AS INTEGER) AS over_odds,
       try_cast(round(last(price ORDER BY outcome_pos) FILTER (is_under)) AS INTEGER) AS under_odds
FROM flatten_event_odds
WHERE lower(book) IN ('draftkings', 'fanduel', 'fanatics')
  AND market IN ('player_pass_yds', 'player_rush_yds', 'player_rec_yds', 'player_receptions')
GROUP BY ALL
