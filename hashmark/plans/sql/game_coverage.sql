WITH held AS (
    SELECT game_id, 'fact' AS kind, team_abbr, NULL AS book, NULL AS ts FROM stored_facts
    UNION ALL SELECT game_id, 'line', NULL, book, line_timestamp FROM stored_lines
    UNION ALL SELECT game_id, 'prop', NULL, book, ts FROM stored_props
)
SELECT game_id, season, week, time_slot,
       count(*) FILTER (kind = 'fact') AS fact_rows, count(*) FILTER (kind = 'line') AS line_rows,
       count(*) FILTER (kind = 'prop') AS prop_rows, count(DISTINCT team_abbr) AS fact_teams,
       count(DISTINCT book) AS books, max(ts) AS last_quote_ts
FROM latest_games
LEFT JOIN held USING (game_id)
GROUP BY ALL
