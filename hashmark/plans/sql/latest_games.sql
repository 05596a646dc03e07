SELECT * FROM game_calendar WHERE is_latest
