SELECT issuer, date_trunc('week', date)::DATE AS week_start, count(*) AS scored,
    avg(coalesce(200 * abs(estimate - sales) / nullif(abs(estimate) + abs(sales), 0), 0)) AS smape
FROM store_days JOIN sales_estimates USING (store, date)
WHERE sales IS NOT NULL AND issuer IS NOT NULL AND isfinite(estimate)
GROUP BY issuer, week_start
