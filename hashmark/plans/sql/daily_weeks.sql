SELECT season, unnest(generate_series(greatest(max(week) - 3, min(week)), max(week)))::INTEGER AS week
FROM slotted_player_stats
WHERE season = (SELECT max(season) FROM slotted_player_stats)
GROUP BY season
