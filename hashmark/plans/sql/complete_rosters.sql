SELECT *, @folded(player_name) || '|' || team || '|' || coalesce(position, '') AS identity_key
FROM rosters
WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND team IS NOT NULL
