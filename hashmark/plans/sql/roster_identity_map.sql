SELECT identity_key, first(player_id ORDER BY n DESC, player_id) AS player_id,
       sum(n)::BIGINT AS listings, count(*) AS distinct_ids
FROM (SELECT identity_key, player_id, count(*) AS n FROM complete_rosters WHERE season BETWEEN 2015 AND 2017 GROUP BY ALL)
GROUP BY identity_key
