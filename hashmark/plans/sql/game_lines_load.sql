SELECT game_id, l.* EXCLUDE (line_seq), NULL::VARCHAR AS line_source
FROM clean_line_feed l
JOIN game_calendar USING (season, week, home_team, away_team)
WHERE season BETWEEN 2015 AND 2017 AND book IN ('DraftKings', 'FanDuel', 'Fanatics') AND line_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, book, line_timestamp ORDER BY line_seq) = 1
