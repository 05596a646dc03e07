SELECT player_id, time_slot, count(DISTINCT game_id) AS games, avg(passing_yards_avg) AS passing_yards,
       avg(rushing_yards_avg) AS rushing_yards, avg(receiving_yards_avg) AS receiving_yards,
       avg(total_touchdowns_avg) AS total_touchdowns, avg(yards) AS slot_yards, overall_yards,
       CASE WHEN overall_yards > 0 THEN avg(yards) / overall_yards END AS slot_index
FROM (SELECT *, avg(yards) OVER (PARTITION BY player_id) AS overall_yards FROM clean_facts)
GROUP BY player_id, time_slot, overall_yards
