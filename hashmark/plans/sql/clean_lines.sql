SELECT * REPLACE (
    @present(spread_open) AS spread_open, @present(spread_close) AS spread_close,
    @present(total_open) AS total_open, @present(total_close) AS total_close
)
FROM stored_lines
