WITH checked AS (
    SELECT 'schedules' AS source, sched_seq AS row_seq, 'null_key' AS reason
    FROM schedules ANTI JOIN game_calendar USING (sched_seq)
    UNION ALL
    SELECT 'rosters', roster_seq, 'null_key' FROM rosters ANTI JOIN complete_rosters USING (roster_seq)
    UNION ALL
    SELECT 'team_desc', team_seq, 'null_key' FROM team_desc WHERE team_abbr IS NULL OR team_name IS NULL
    UNION ALL
    SELECT 'weekly_stats', stat_seq,
           CASE WHEN s.season IS NULL THEN 'null_key'
                WHEN s.season NOT BETWEEN 2015 AND 2017 THEN NULL
                WHEN g.team IS NULL THEN 'no_game'
                WHEN stat_seq NOT IN (SELECT stat_seq FROM slotted_player_stats) THEN 'unknown_slot'
                WHEN opponent_team IS NULL OR player_name IS NULL OR position IS NULL THEN 'null_key' END
    FROM weekly_stats s
    LEFT JOIN (SELECT DISTINCT season, week, team FROM team_games) g
        ON g.season = s.season AND g.week = s.week AND g.team = s.recent_team
    UNION ALL
    SELECT 'betting_lines', line_seq,
           CASE WHEN season IS NULL THEN 'null_key'
                WHEN season NOT BETWEEN 2015 AND 2017 THEN NULL
                WHEN book NOT IN ('DraftKings', 'FanDuel', 'Fanatics') THEN 'unlisted_book'
                WHEN game_id IS NULL THEN 'no_game'
                WHEN line_timestamp IS NULL THEN 'no_timestamp'
                WHEN line_seq > min(line_seq) OVER (PARTITION BY game_id, book, line_timestamp) THEN 'repeated_key' END
    FROM clean_line_feed
    LEFT JOIN (SELECT DISTINCT season, week, home_team, away_team, game_id FROM game_calendar)
        USING (season, week, home_team, away_team)
)
SELECT * FROM checked WHERE reason IS NOT NULL
