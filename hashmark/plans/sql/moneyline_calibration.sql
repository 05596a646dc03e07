WITH priced AS (
    SELECT book, @implied(home_moneyline) / (@implied(home_moneyline) + @implied(away_moneyline)) AS p,
           (home_score > away_score)::INTEGER AS y
    FROM closing_lines
    JOIN latest_games USING (game_id)
    WHERE home_score <> away_score
)
SELECT book, least(floor(10 * p + 1e-9), 9)::INTEGER AS decile, count(*) AS games, avg(p) AS mean_probability,
       avg(y) AS home_win_rate, avg((p - y) * (p - y)) AS brier_score
FROM priced
WHERE p IS NOT NULL
GROUP BY ALL
