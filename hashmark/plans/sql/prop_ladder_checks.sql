WITH rungs AS (
    SELECT game_id, book, player_name, market, ts, side, lag(line_value) OVER ladder AS lower_line,
           line_value AS higher_line, lag(odds) OVER ladder AS lower_odds, odds AS higher_odds
    FROM clean_props UNPIVOT (odds FOR side IN (over_odds AS 'over', under_odds AS 'under'))
    WHERE line_value IS NOT NULL AND @valid(odds)
    WINDOW ladder AS (PARTITION BY game_id, book, player_name, market, ts, side ORDER BY line_value)
)
SELECT *
FROM rungs
WHERE (side = 'over' AND @comparable(lower_odds) > @comparable(higher_odds))
   OR (side = 'under' AND @comparable(higher_odds) > @comparable(lower_odds))
