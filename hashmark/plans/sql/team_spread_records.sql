WITH covered AS (
    SELECT *, margin + CASE WHEN is_home THEN consensus_spread ELSE -consensus_spread END AS cover_margin
    FROM team_games
    JOIN game_consensus USING (game_id)
    WHERE is_latest
)
SELECT season, team AS team_abbr, count(*) AS games, count(*) FILTER (margin > 0) AS wins,
       count(*) FILTER (cover_margin > 0) AS covers, count(*) FILTER (cover_margin < 0) AS misses,
       count(*) FILTER (cover_margin = 0) AS pushes, avg(cover_margin) AS mean_cover_margin
FROM covered
WHERE cover_margin IS NOT NULL
GROUP BY ALL
