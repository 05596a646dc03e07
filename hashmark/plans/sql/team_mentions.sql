SELECT team_abbr, team_name, min(team_seq) AS team_seq FROM team_desc WHERE team_abbr IS NOT NULL GROUP BY ALL
