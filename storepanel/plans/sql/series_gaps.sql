SELECT store, date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - date - 1)::INT AS missing_days
FROM (
    SELECT store, date, lead(date) OVER (PARTITION BY store ORDER BY date) AS next_date
    FROM store_days
)
WHERE next_date - date > 1
