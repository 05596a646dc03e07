WITH weeks AS (
    SELECT player_id, season * 100 + week AS seasonweek, coalesce(max(total_touchdowns_avg) > 0, false) AS scored,
           sum(total_touchdowns_avg) AS touchdowns
    FROM clean_facts
    GROUP BY ALL
), runs AS (
    SELECT *, seasonweek = max(seasonweek) OVER (PARTITION BY player_id) AS is_last,
           row_number() OVER (PARTITION BY player_id ORDER BY seasonweek)
         - row_number() OVER (PARTITION BY player_id, scored ORDER BY seasonweek) AS run
    FROM weeks
)
SELECT player_id, min(seasonweek) AS first_seasonweek, max(seasonweek) AS last_seasonweek, count(*) AS appearances,
       sum(touchdowns) AS touchdowns, bool_or(is_last) AS active
FROM runs
WHERE scored
GROUP BY player_id, run
HAVING count(*) >= 2
