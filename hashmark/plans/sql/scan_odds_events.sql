WITH polls AS (
    SELECT poll_id, snapshot_ts, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS events
    FROM (SELECT DISTINCT * FROM event_listings)
), listed AS (
    SELECT poll_id, snapshot_ts, generate_subscripts(events, 1)::INTEGER - 1 AS event_pos, unnest(events) AS event
    FROM polls
)
SELECT poll_id, event_pos, event ->> 'id' AS event_id, event ->> 'home_team' AS home_team,
       event ->> 'away_team' AS away_team, @instant(commence_time) AS commence_ts, snapshot_ts
FROM (SELECT *, event ->> 'commence_time' AS commence_time FROM listed WHERE json_type(event) = 'OBJECT')
