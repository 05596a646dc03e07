WITH weeks AS (
    SELECT player_id, season * 100 + week AS seasonweek, min(team_abbr) AS team_abbr FROM stored_facts GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seasonweek)
            - row_number() OVER (PARTITION BY player_id, team_abbr ORDER BY seasonweek) AS run
    FROM weeks
)
SELECT player_id, (row_number() OVER career)::INTEGER AS stint_no, team_abbr, min(seasonweek) AS first_seasonweek,
       max(seasonweek) AS last_seasonweek, count(*) AS weeks, lead(team_abbr) OVER career AS next_team
FROM runs
GROUP BY player_id, team_abbr, run
WINDOW career AS (PARTITION BY player_id ORDER BY min(seasonweek))
