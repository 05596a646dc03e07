SELECT * REPLACE (
    @present(passing_yards) AS passing_yards, @present(passing_tds) AS passing_tds,
    @present(interceptions) AS interceptions, @present(attempts) AS attempts,
    @present(completions) AS completions, @present(rushing_yards) AS rushing_yards,
    @present(rushing_tds) AS rushing_tds, @present(carries) AS carries,
    @present(receptions) AS receptions, @present(receiving_yards) AS receiving_yards,
    @present(receiving_tds) AS receiving_tds, @present(sacks) AS sacks,
    @present(fumbles_recovered) AS fumbles_recovered
)
FROM weekly_stats
