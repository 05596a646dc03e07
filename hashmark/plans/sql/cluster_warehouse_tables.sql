WITH lookups AS (
    SELECT 'facts_week' AS access_path, count(*) AS n FROM stored_facts GROUP BY season, week
    UNION ALL SELECT 'facts_matchup', count(*) FROM stored_facts GROUP BY team_abbr, opponent_abbr, time_slot
    UNION ALL SELECT 'facts_player', count(*) FROM stored_facts GROUP BY player_id
    UNION ALL SELECT 'facts_game', count(*) FROM stored_facts GROUP BY game_id
    UNION ALL SELECT 'lines_game_book', count(*) FROM stored_lines GROUP BY game_id, book
    UNION ALL SELECT 'props_seasonweek', count(*) FROM stored_props GROUP BY season * 100 + week
    UNION ALL SELECT unnest(['facts_week', 'facts_matchup', 'facts_player', 'facts_game', 'lines_game_book',
                             'props_seasonweek']), 0
)
SELECT access_path, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0) AS key_count, max(n) AS largest_key_rows
FROM lookups
GROUP BY access_path
