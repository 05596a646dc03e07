WITH errors AS (
    SELECT measure, amount, abs(amount - amount::FLOAT::DOUBLE) AS error
    FROM (SELECT * FROM clean_stats UNION ALL BY NAME SELECT NULL AS stat_seq)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        passing_yards, passing_tds, interceptions, attempts, completions, rushing_yards, rushing_tds, carries,
        receptions, receiving_yards, receiving_tds, sacks, fumbles_recovered))
)
SELECT measure, count(amount) AS value_count, count(*) FILTER (error > 0) AS changed_count,
       coalesce(max(error), 0) AS max_error, coalesce(max(error), 0) <= 0.0005 AS narrowed
FROM errors
GROUP BY measure
