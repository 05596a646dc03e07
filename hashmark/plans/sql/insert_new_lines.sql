SELECT * FROM stored_lines
UNION ALL BY NAME
SELECT * FROM stamped_lines ANTI JOIN stored_lines USING (game_id, book, line_timestamp)
