WITH weeks AS (
    SELECT season, week FROM stored_facts INTERSECT SELECT season, week FROM player_facts_load
), both_sides AS (
    SELECT *, 'stored' AS side FROM clean_facts UNION ALL BY NAME SELECT *, 'fresh' AS side FROM player_facts_load
), compared AS (
    SELECT game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position, measure,
           CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'fresh' THEN 'added' ELSE 'removed' END AS change,
           count(amount) = 1 OR max(amount) - min(amount) > 0.000001 AS differs
    FROM both_sides UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        passing_yards_avg, passing_tds_avg, interceptions_avg, attempts_avg, completions_avg, rushing_yards_avg,
        rushing_tds_avg, carries_avg, receptions_avg, receiving_yards_avg, receiving_tds_avg, sacks_avg,
        total_touchdowns_avg))
    GROUP BY ALL
)
SELECT * EXCLUDE (measure, differs), string_agg(measure, ',' ORDER BY measure) FILTER (change = 'changed') AS changed_measures
FROM compared
SEMI JOIN weeks USING (season, week)
WHERE change <> 'changed' OR differs
GROUP BY ALL
