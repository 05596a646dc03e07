WITH moves AS (SELECT * FROM spread_steps WHERE spread_change <> 0)
SELECT m.game_id, m.book, m.line_timestamp, m.spread_change, count(DISTINCT l.book) AS leading_books,
       first(l.book ORDER BY l.line_timestamp, l.book) AS first_book, min(l.line_timestamp) AS first_move_ts
FROM moves m
JOIN moves l ON l.game_id = m.game_id AND l.book <> m.book AND sign(l.spread_change) = sign(m.spread_change)
    AND epoch_us(m.line_timestamp) - epoch_us(l.line_timestamp) BETWEEN 0 AND 1800000000
GROUP BY ALL
