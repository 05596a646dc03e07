SELECT *, coalesce(passing_yards_avg, 0) + coalesce(rushing_yards_avg, 0) + coalesce(receiving_yards_avg, 0) AS yards
FROM (
    SELECT * REPLACE (
        @present(passing_yards_avg) AS passing_yards_avg, @present(passing_tds_avg) AS passing_tds_avg,
        @present(interceptions_avg) AS interceptions_avg, @present(attempts_avg) AS attempts_avg,
        @present(completions_avg) AS completions_avg, @present(rushing_yards_avg) AS rushing_yards_avg,
        @present(rushing_tds_avg) AS rushing_tds_avg, @present(carries_avg) AS carries_avg,
        @present(receptions_avg) AS receptions_avg, @present(receiving_yards_avg) AS receiving_yards_avg,
        @present(receiving_tds_avg) AS receiving_tds_avg, @present(sacks_avg) AS sacks_avg,
        @present(total_touchdowns_avg) AS total_touchdowns_avg
    )
    FROM stored_facts
)
