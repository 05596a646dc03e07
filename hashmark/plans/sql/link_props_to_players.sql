WITH named AS (
    SELECT DISTINCT game_id, @folded(player_name) AS name_key, player_id FROM stored_facts
), preferred AS (
    SELECT * FROM named QUALIFY rank() OVER (PARTITION BY game_id, name_key ORDER BY starts_with(player_id, 'legacy_')) = 1
), quoted AS (
    SELECT game_id, player_name, @folded(player_name) AS name_key, count(*) AS quotes FROM stored_props GROUP BY ALL
)
SELECT game_id, player_name, CASE WHEN count(player_id) = 1 THEN min(player_id) END AS player_id,
       count(preferred.player_id) AS candidates, quotes
FROM quoted
LEFT JOIN preferred USING (game_id, name_key)
GROUP BY game_id, player_name, quotes
