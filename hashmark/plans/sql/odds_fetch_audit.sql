WITH fetches AS (
    SELECT fetch_id, poll_id, event_id, count(*) AS deliveries,
           any_value(CASE WHEN json_valid(body) THEN json_type(body) END) AS body_type
    FROM event_odds
    GROUP BY ALL
)
SELECT fetch_id, poll_id, event_id,
       CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'broken'
            WHEN listings IS NULL THEN 'unlisted'
            WHEN in_band IS NULL THEN 'unmatched'
            WHEN quoted IS NULL THEN 'empty'
            WHEN NOT in_band THEN 'fallback'
            ELSE 'ok' END AS status,
       deliveries, coalesce(quoted, 0) AS outcomes,
       fetch_id > min(fetch_id) OVER (PARTITION BY poll_id, event_id) AS is_retry
FROM fetches
LEFT JOIN (SELECT fetch_id, count(*) AS quoted FROM flatten_event_odds GROUP BY ALL) USING (fetch_id)
LEFT JOIN (SELECT poll_id, event_id, count(*) AS listings FROM scan_odds_events GROUP BY ALL) USING (poll_id, event_id)
LEFT JOIN (SELECT poll_id, event_id, bool_or(in_band) AS in_band FROM match_events_to_games GROUP BY ALL)
    USING (poll_id, event_id)
