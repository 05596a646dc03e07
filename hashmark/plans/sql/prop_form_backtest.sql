WITH weekly AS (
    SELECT player_id, market, season * 100 + week AS seasonweek, avg(amount) AS amount
    FROM clean_facts UNPIVOT (amount FOR market IN (
        passing_yards_avg AS 'player_pass_yds', rushing_yards_avg AS 'player_rush_yds',
        receiving_yards_avg AS 'player_rec_yds', receptions_avg AS 'player_receptions'))
    GROUP BY ALL
), with_form AS (
    SELECT r.*, list_avg(list(amount ORDER BY seasonweek)[-4:]) AS form
    FROM prop_results r
    JOIN weekly w ON w.player_id = r.player_id AND w.market = r.market AND seasonweek < season * 100 + week
    WHERE outcome <> 'void' AND line_value > 0
    GROUP BY ALL
    HAVING count(*) >= 4
), by_week AS (
    SELECT book, market, season, week, count(*) AS bets,
           count(*) FILTER (outcome = if(form > line_value, 'over', 'under')) AS wins,
           sum(1 + if(form > line_value, over_profit, under_profit)) AS returned
    FROM with_form
    WHERE form > 1.125 * line_value OR form < 0.875 * line_value
    GROUP BY ALL
)
SELECT *, (sum(bets) OVER so_far)::BIGINT AS running_bets, sum(returned) OVER so_far AS running_returned
FROM by_week
WINDOW so_far AS (PARTITION BY book, market ORDER BY season, week)
