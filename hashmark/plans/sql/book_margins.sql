SELECT book, market, season, count(*) AS quotes, avg(overround) AS mean_overround, min(overround) AS min_overround,
       max(overround) AS max_overround
FROM (
    SELECT book, 'moneyline' AS market, season, @implied(home_moneyline) + @implied(away_moneyline) AS overround
    FROM stored_lines
    UNION ALL
    SELECT book, market, season, @implied(over_odds) + @implied(under_odds) FROM stored_props
)
WHERE overround IS NOT NULL
GROUP BY ALL
