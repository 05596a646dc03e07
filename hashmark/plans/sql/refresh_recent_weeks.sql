SELECT * FROM stored_facts ANTI JOIN daily_weeks USING (season, week)
UNION ALL BY NAME
SELECT * FROM stamped_facts SEMI JOIN daily_weeks USING (season, week)
