SELECT m.*, count(*) OVER offer AS snapshots, arg_min(line_value, ts) OVER offer AS opening_line
FROM prop_main_lines m
JOIN latest_games USING (game_id)
WHERE ts <= kickoff
WINDOW offer AS (PARTITION BY game_id, book, player_name, market)
QUALIFY ts = max(ts) OVER offer
