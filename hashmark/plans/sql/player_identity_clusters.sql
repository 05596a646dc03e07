WITH RECURSIVE links AS (
    SELECT DISTINCT a.player_id AS a, b.player_id AS b FROM complete_rosters a JOIN complete_rosters b USING (identity_key)
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS player_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY a
