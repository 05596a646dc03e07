SELECT team_abbr, team_name FROM team_mentions QUALIFY team_seq = max(team_seq) OVER (PARTITION BY team_abbr)
