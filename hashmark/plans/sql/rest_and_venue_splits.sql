WITH rested AS (
    SELECT game_id, team AS team_abbr, is_home,
           played_on - lag(played_on) OVER (PARTITION BY team, season ORDER BY kickoff, game_id) AS days_off
    FROM (SELECT *, timezone('UTC', kickoff)::DATE AS played_on FROM team_games)
    WHERE is_latest AND kickoff IS NOT NULL AND home_team <> away_team
)
SELECT position, time_slot, is_home,
       CASE WHEN days_off < 6 THEN 'short' WHEN days_off <= 8 THEN 'normal' WHEN days_off > 8 THEN 'long'
            ELSE 'opener' END AS rest,
       count(*) AS fact_rows, avg(yards) AS mean_yards
FROM clean_facts
JOIN rested USING (game_id, team_abbr)
GROUP BY ALL
