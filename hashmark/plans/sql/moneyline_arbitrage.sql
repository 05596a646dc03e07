WITH standing AS (
    SELECT m.game_id, seen_at, book, home_moneyline, away_moneyline,
           @implied(home_moneyline) AS home_chance, @implied(away_moneyline) AS away_chance
    FROM (SELECT DISTINCT game_id, line_timestamp AS seen_at FROM stored_lines) m
    JOIN stored_lines q ON q.game_id = m.game_id AND epoch_us(seen_at) - epoch_us(line_timestamp) BETWEEN 0 AND 3600000000
    QUALIFY row_number() OVER (PARTITION BY m.game_id, seen_at, book ORDER BY line_timestamp DESC) = 1
)
SELECT game_id, seen_at,
       first(book ORDER BY home_chance NULLS LAST, book) AS home_book,
       first(book ORDER BY away_chance NULLS LAST, book) AS away_book,
       first(home_moneyline ORDER BY home_chance NULLS LAST, book) AS home_moneyline,
       first(away_moneyline ORDER BY away_chance NULLS LAST, book) AS away_moneyline,
       min(home_chance) + min(away_chance) AS implied_sum
FROM standing
GROUP BY game_id, seen_at
HAVING implied_sum < 0.999999
