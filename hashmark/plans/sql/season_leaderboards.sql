WITH totals AS (
    SELECT season, position, replace(name, '_avg', '') AS measure, player_id, round(sum(amount), 3) AS total,
           count(DISTINCT game_id) AS games
    FROM clean_facts UNPIVOT INCLUDE NULLS (amount FOR name IN (
        passing_yards_avg, rushing_yards_avg, receiving_yards_avg, receptions_avg, total_touchdowns_avg))
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY season, position, measure ORDER BY total DESC))::INTEGER AS place
FROM totals
WHERE total > 0
QUALIFY place <= 10
