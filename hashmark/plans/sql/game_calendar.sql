WITH listed AS (
    SELECT * REPLACE (printf('%04d_%02d_%s_%s', season, week, home_team, away_team) AS game_id),
           @wall_clock(gameday) AS written, @instant(gameday) AS kickoff
    FROM schedules
    WHERE season IS NOT NULL AND week IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT sched_seq, game_id, season, week, home_team, away_team, kickoff,
       CASE WHEN dayname(written) IN ('Thursday', 'Monday') THEN dayname(written)
            WHEN dayname(written) <> 'Sunday' THEN 'Unknown'
            WHEN hour(written) < 12 THEN 'Sunday Morning'
            WHEN hour(written) = 13 THEN 'Sunday Early Window'
            WHEN hour(written) IN (15, 16) THEN 'Sunday Late Window'
            WHEN hour(written) >= 19 THEN 'Sunday Night'
            ELSE 'Unknown' END AS time_slot,
       home_score, away_score, sched_seq = max(sched_seq) OVER (PARTITION BY game_id) AS is_latest
FROM listed
