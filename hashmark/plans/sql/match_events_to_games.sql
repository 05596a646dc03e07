SELECT poll_id, event_pos, event_id, game_id, season, week, g.home_team, g.away_team,
       coalesce(abs(timezone('UTC', kickoff)::DATE - timezone('UTC', commence_ts)::DATE) <= 2, false) AS in_band
FROM scan_odds_events e
JOIN team_alias_map h ON h.alias_name = coalesce(@folded(e.home_team), '') AND h.team_abbr <> ''
JOIN team_alias_map a ON a.alias_name = coalesce(@folded(e.away_team), '') AND a.team_abbr <> ''
JOIN game_calendar g ON g.home_team = h.team_abbr AND g.away_team = a.team_abbr
WHERE event_id IS NOT NULL AND season BETWEEN 2015 AND 2017
QUALIFY row_number() OVER (PARTITION BY poll_id, event_pos ORDER BY in_band DESC, sched_seq) = 1
