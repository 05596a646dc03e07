WITH by_player AS (
    SELECT team_abbr, opponent_abbr, time_slot, player_id,
           sum(coalesce(rushing_yards_avg, 0) + coalesce(receiving_yards_avg, 0)) AS yards
    FROM clean_facts
    GROUP BY ALL
), meetings AS (
    SELECT team_abbr, opponent_abbr, time_slot, count(DISTINCT game_id) AS games, max(season * 100 + week) AS last_seasonweek
    FROM stored_facts
    GROUP BY ALL
)
SELECT meetings.*, sum(yards) OVER matchup / games AS yards_per_game, player_id AS top_player_id, yards AS top_player_yards
FROM meetings
JOIN by_player USING (team_abbr, opponent_abbr, time_slot)
WINDOW matchup AS (PARTITION BY team_abbr, opponent_abbr, time_slot)
QUALIFY row_number() OVER (matchup ORDER BY round(yards, 3) DESC, player_id) = 1
