SELECT *, TIMESTAMPTZ '2017-12-20 00:00:00+00' AS load_ts FROM game_lines_load
