WITH allowed AS (
    SELECT season, opponent_abbr, position, count(DISTINCT game_id) AS games, sum(yards) / games AS yards_per_game,
           sum(coalesce(total_touchdowns_avg, 0)) / games AS touchdowns_per_game
    FROM clean_facts
    WHERE position <> 'DEF'
    GROUP BY season, opponent_abbr, position
)
SELECT *, avg(yards_per_game) OVER (PARTITION BY season, position) AS position_mean,
       (rank() OVER (PARTITION BY season, position ORDER BY round(yards_per_game, 6) DESC))::INTEGER AS place
FROM allowed
