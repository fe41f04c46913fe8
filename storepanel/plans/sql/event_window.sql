-- uses: store_months
WITH sides AS (
    SELECT store_months.*, year >= competition_open_since_year AS is_after
    FROM store_months JOIN stores USING (store)
)
SELECT store,
    CASE WHEN is_after THEN row_number() OVER (side ORDER BY year, month) - 1
        ELSE -row_number() OVER (side ORDER BY year DESC, month DESC) END::INT AS month_offset,
    year, month, mean_sales, mean_customers
FROM sides
WINDOW side AS (PARTITION BY store, is_after)
QUALIFY month_offset BETWEEN -4 AND 3 AND count(DISTINCT is_after) OVER (PARTITION BY store) = 2
