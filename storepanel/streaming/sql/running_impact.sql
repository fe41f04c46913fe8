-- uses: event_window
SELECT store,
    (count(*) FILTER (month_offset < 0))::INT AS months_before,
    (count(*) FILTER (month_offset >= 0))::INT AS months_after,
    avg(mean_sales) FILTER (month_offset < 0) AS mean_sales_before,
    avg(mean_sales) FILTER (month_offset >= 0) AS mean_sales_after,
    (mean_sales_after / nullif(mean_sales_before, 0) - 1) * 100 AS impact_pct
FROM event_window GROUP BY store
