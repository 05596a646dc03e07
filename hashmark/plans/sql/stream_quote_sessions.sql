WITH gaps AS (
    SELECT game_id, book, line_timestamp,
           epoch_us(line_timestamp) - epoch_us(lag(line_timestamp) OVER (PARTITION BY game_id ORDER BY line_timestamp)) AS gap
    FROM stored_lines
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY game_id ORDER BY line_timestamp) AS burst FROM gaps
)
SELECT game_id, min(line_timestamp) AS first_ts, max(line_timestamp) AS last_ts, count(*) AS quotes,
       count(DISTINCT book) AS books
FROM numbered
GROUP BY game_id, burst
