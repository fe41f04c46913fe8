-- uses: event_window, later_competitor_stores
WITH peers AS (
    SELECT store_type, year, month, avg(mean_sales) AS peer_sales
    FROM store_months JOIN stores USING (store)
    WHERE store NOT IN (SELECT store FROM later_competitor_stores)
    GROUP BY ALL
), changes AS (
    SELECT store, store_type,
        (avg(mean_sales) FILTER (month_offset >= 0)
            / nullif(avg(mean_sales) FILTER (month_offset < 0), 0) - 1) * 100 AS impact_pct,
        (avg(peer_sales) FILTER (month_offset >= 0)
            / nullif(avg(peer_sales) FILTER (month_offset < 0), 0) - 1) * 100 AS peer_pct
    FROM event_window JOIN stores USING (store) LEFT JOIN peers USING (store_type, year, month)
    GROUP BY store, store_type
)
SELECT *, impact_pct - peer_pct AS net_pct FROM changes WHERE impact_pct IS NOT NULL
