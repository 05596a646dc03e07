SELECT player_id, season, week, sum(yards) AS yards FROM clean_facts GROUP BY ALL
