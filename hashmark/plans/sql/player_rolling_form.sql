SELECT *, (count(*) OVER before)::INTEGER AS prior_weeks, avg(yards) OVER before AS prior_mean,
       max(yards) OVER before AS prior_best, sum(yards) OVER (PARTITION BY player_id, season ORDER BY week) AS season_yards
FROM weekly_yards
WINDOW before AS (PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
