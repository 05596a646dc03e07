WITH seasons AS (
    SELECT player_id, season, count(*) AS weeks, avg(yards) AS mean_yards, median(yards) AS median_yards,
           stddev_samp(yards) AS yards_stddev, CASE WHEN count(*) > 1 THEN regr_slope(yards, week) END AS weekly_slope
    FROM weekly_yards
    GROUP BY ALL
)
SELECT s.*, p.mean_yards AS previous_mean
FROM seasons s
LEFT JOIN seasons p ON p.player_id = s.player_id AND p.season = s.season - 1
