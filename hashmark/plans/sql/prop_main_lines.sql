SELECT game_id, book, player_name, market, ts, line_value, over_odds, under_odds
FROM clean_props
WHERE line_value IS NOT NULL AND @valid(over_odds) AND @valid(under_odds)
QUALIFY row_number() OVER (
    PARTITION BY game_id, book, player_name, market, ts
    ORDER BY round(abs(@implied(over_odds) - @implied(under_odds)), 9), line_value) = 1
