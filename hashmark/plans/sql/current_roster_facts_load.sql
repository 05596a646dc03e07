SELECT * REPLACE (true AS current_roster_only)
FROM player_facts_load
WHERE player_id IN (SELECT player_id FROM rosters WHERE season = 2017)
