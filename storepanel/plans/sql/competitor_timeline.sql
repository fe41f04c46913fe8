-- uses: panel
WITH monthly AS (
    SELECT store, year, month, year || '-' || month AS year_month,
        row_number() OVER (PARTITION BY store ORDER BY year, month)::INT - 1 AS month_ordinal,
        avg(sales) AS mean_sales, avg(customers) AS mean_customers,
        max(days_to_competitor) AS days_to_competitor,
        min(competition_distance) AS competition_distance
    FROM panel GROUP BY store, year, month
)
SELECT *,
    month_ordinal IS NOT DISTINCT FROM
        min(month_ordinal) FILTER (days_to_competitor >= 0) OVER (PARTITION BY store)
        AS is_turning_point
FROM monthly
