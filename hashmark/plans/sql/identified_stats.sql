SELECT s.*, i.player_id,
       m.* EXCLUDE (stat_seq, player_id, player_name, player_display_name, position, recent_team, opponent_team, season, week)
FROM slotted_player_stats s
JOIN resolve_player_ids i USING (stat_seq)
JOIN clean_stats m USING (stat_seq)
