SELECT game_id, market, @folded(player_name) AS player_key, count(DISTINCT book) AS books,
       first(book ORDER BY line_value, c.over_odds DESC, book) AS over_book, min(line_value) AS over_line,
       first(c.over_odds ORDER BY line_value, c.over_odds DESC) AS over_odds,
       first(book ORDER BY line_value DESC, c.under_odds DESC, book) AS under_book, max(line_value) AS under_line,
       first(c.under_odds ORDER BY line_value DESC, c.under_odds DESC) AS under_odds,
       max(line_value) - min(line_value) AS middle_width
FROM prop_closing_lines c
GROUP BY ALL
HAVING books >= 2
