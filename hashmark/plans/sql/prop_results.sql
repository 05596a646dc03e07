WITH performances AS (
    SELECT * EXCLUDE (player_name)
    FROM clean_facts
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id ORDER BY position, team_abbr, opponent_abbr, time_slot, season, week) = 1
)
SELECT game_id, book, player_name, market, player_id, season, week, team_abbr, time_slot, line_value, over_odds, under_odds,
       CASE market WHEN 'player_pass_yds' THEN passing_yards_avg WHEN 'player_rush_yds' THEN rushing_yards_avg
                   WHEN 'player_rec_yds' THEN receiving_yards_avg WHEN 'player_receptions' THEN receptions_avg END AS actual,
       CASE WHEN actual > line_value THEN 'over' WHEN actual < line_value THEN 'under'
            WHEN actual = line_value THEN 'push' ELSE 'void' END AS outcome,
       CASE outcome WHEN 'over' THEN if(over_odds > 0, over_odds / 100, -100 / over_odds)
                    WHEN 'under' THEN -1 ELSE 0 END AS over_profit,
       CASE outcome WHEN 'under' THEN if(under_odds > 0, under_odds / 100, -100 / under_odds)
                    WHEN 'over' THEN -1 ELSE 0 END AS under_profit
FROM prop_closing_lines
JOIN link_props_to_players USING (game_id, player_name)
LEFT JOIN performances USING (game_id, player_id)
