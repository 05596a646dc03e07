WITH looked_up AS (
    SELECT s.*, m.player_id AS roster_id,
           CASE WHEN @trimmed(s.player_id) NOT IN ('', 'None', 'nan') THEN 'feed'
                WHEN m.player_id IS NOT NULL THEN 'roster'
                ELSE 'surrogate' END AS id_source
    FROM weekly_stats s
    LEFT JOIN roster_identity_map m
        ON m.identity_key = @folded(player_name) || '|' || recent_team || '|' || coalesce(position, '')
    WHERE season BETWEEN 2015 AND 2017
)
SELECT stat_seq,
       CASE id_source WHEN 'feed' THEN player_id WHEN 'roster' THEN roster_id
            ELSE 'legacy_' || left(sha1(concat_ws('|', coalesce(player_name, 'None'), season,
                 coalesce(week::VARCHAR, 'None'), coalesce(recent_team, 'None'), coalesce(opponent_team, 'None'))), 16)
       END AS player_id,
       id_source
FROM looked_up
