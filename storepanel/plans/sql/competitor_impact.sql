-- uses: event_window
WITH sides AS (
    SELECT store,
        avg(mean_customers ORDER BY month_offset) FILTER (month_offset < 0) AS customers_before,
        avg(mean_customers ORDER BY month_offset) FILTER (month_offset >= 0) AS customers_after,
        avg(mean_sales ORDER BY month_offset) FILTER (month_offset < 0) AS sales_before,
        avg(mean_sales ORDER BY month_offset) FILTER (month_offset >= 0) AS sales_after
    FROM event_window GROUP BY store
)
SELECT store,
    round_even(if(isnan(competition_distance), NULL, competition_distance) * 100, 0) / 100
        AS competition_distance,
    round_even(customers_before * 100, 0) / 100 AS mean_customers_4m_before,
    round_even(customers_after * 100, 0) / 100 AS mean_customers_4m_after,
    round_even(sales_before * 100, 0) / 100 AS mean_sales_4m_before,
    round_even(sales_after * 100, 0) / 100 AS mean_sales_4m_after,
    round_even(abs(sales_after - sales_before) * 100, 0) / 100 AS abs_mean_difference,
    round_even((sales_after / nullif(sales_before, 0) - 1) * 100 * 100, 0) / 100 AS impact_pct,
    round_even((customers_after / nullif(customers_before, 0) - 1) * 100 * 100, 0) / 100
        AS impact_customers_pct
FROM sides JOIN stores USING (store)
