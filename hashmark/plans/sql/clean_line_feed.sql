SELECT line_seq, season, week_number AS week, team_home AS home_team, team_away AS away_team, favorite AS favorite_team,
       CASE WHEN name = 'dk' OR (name LIKE '%draft%' AND name LIKE '%king%') THEN 'DraftKings'
            WHEN name = 'fd' OR (name LIKE '%fan%' AND name LIKE '%duel%') THEN 'FanDuel'
            WHEN name LIKE '%fanatic%' THEN 'Fanatics'
            ELSE coalesce(@trimmed(provider), '') END AS book,
       @number(spread_open) AS spread_open, @number(spread) AS spread_close,
       @number(total_opening) AS total_open, @number(total) AS total_close,
       try_cast(round(@number(ml_home)) AS INTEGER) AS home_moneyline,
       try_cast(round(@number(ml_away)) AS INTEGER) AS away_moneyline,
       @instant(updated_at) AS line_timestamp
FROM (SELECT *, @folded(provider) AS name FROM betting_lines)
