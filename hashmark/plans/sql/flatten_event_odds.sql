WITH documents AS (
    SELECT fetch_id, poll_id, event_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.bookmakers[*]') END AS items
    FROM (SELECT DISTINCT * FROM event_odds)
), books AS (
    SELECT * EXCLUDE (item), item ->> 'title' AS title, json_extract(item, '$.markets[*]') AS items
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INTEGER - 1 AS book_pos, unnest(items) AS item FROM documents)
), markets AS (
    SELECT * EXCLUDE (item), item ->> 'key' AS market, json_extract(item, '$.outcomes[*]') AS items
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INTEGER - 1 AS market_pos, unnest(items) AS item FROM books)
), outcomes AS (
    SELECT *, coalesce(item ->> 'name', '') AS name
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INTEGER - 1 AS outcome_pos, unnest(items) AS item FROM markets)
)
SELECT fetch_id, poll_id, event_id, book_pos, market_pos, outcome_pos, coalesce(@trimmed(title), '') AS book, market,
       coalesce(nullif(item ->> 'description', ''), name) AS player_name,
       (item ->> 'point')::DOUBLE AS line_value, (item ->> 'price')::DOUBLE AS price,
       lower(name) LIKE '%over%' AS is_over, lower(name) LIKE '%under%' AS is_under
FROM outcomes
WHERE json_type(item) = 'OBJECT'
