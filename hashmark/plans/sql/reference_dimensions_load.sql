SELECT 'dim_team' AS table_name, team_abbr AS member_key, team_name AS member_name FROM team_dimension
UNION ALL
SELECT 'dim_timeslot', *
FROM (VALUES ('1', 'Thursday'), ('2', 'Monday'), ('3', 'Sunday Morning'), ('4', 'Sunday Early Window'),
             ('5', 'Sunday Late Window'), ('6', 'Sunday Night'))
