SELECT *, true AS is_home, home_team AS team, home_score::BIGINT - away_score AS margin FROM game_calendar
UNION ALL
SELECT *, false, away_team, away_score::BIGINT - home_score FROM game_calendar
