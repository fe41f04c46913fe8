-- uses: event_window
SELECT month_offset, count(*) AS store_count, avg(100 * mean_sales / base) AS sales_index
FROM event_window
JOIN (
    SELECT store, avg(mean_sales) AS base FROM event_window WHERE month_offset < 0 GROUP BY store
) USING (store)
WHERE base <> 0 AND mean_sales IS NOT NULL
GROUP BY month_offset
