WITH fair AS (
    SELECT game_id, kickoff,
           median(@implied(home_moneyline) / (@implied(home_moneyline) + @implied(away_moneyline))) AS home_chance
    FROM closing_lines
    GROUP BY ALL
    HAVING home_chance IS NOT NULL
), offered AS (
    SELECT game_id, book, ((epoch_us(kickoff) - epoch_us(line_timestamp)) // 86400000000)::INTEGER AS days_before,
           unnest(['home', 'away']) AS side,
           unnest([home_moneyline, away_moneyline]) AS odds,
           unnest([home_chance, 1 - home_chance]) AS chance
    FROM clean_lines
    JOIN fair USING (game_id)
    WHERE line_timestamp <= kickoff
), by_game AS (
    SELECT book, side, days_before, game_id,
           count(*) AS bets, count(*) FILTER (worth > 1.000000001) AS value_bets, avg(worth) AS worth
    FROM (SELECT *, chance * CASE WHEN odds > 0 THEN 1 + odds / 100 ELSE 1 - 100 / odds END AS worth FROM offered)
    WHERE @valid(odds)
    GROUP BY ALL
)
SELECT book, side, days_before, sum(bets)::BIGINT AS bets, count(*) AS games,
       sum(value_bets)::BIGINT AS value_bets, avg(worth) AS mean_value
FROM by_game
GROUP BY ALL
