WITH from_feed AS (
    SELECT @folded(team_name) AS alias_name, arg_max(upper(@trimmed(team_abbr)), team_seq) AS team_abbr
    FROM team_mentions
    WHERE team_name IS NOT NULL
    GROUP BY 1
)
SELECT *, 'feed' AS origin FROM from_feed
UNION ALL
SELECT *, 'fallback' FROM fallback_aliases ANTI JOIN from_feed USING (alias_name)
