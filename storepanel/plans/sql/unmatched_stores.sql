SELECT store, 'stores' AS missing_from, count(*) AS records, sum(sales)::BIGINT AS total_sales
FROM store_days ANTI JOIN stores USING (store) GROUP BY store
UNION ALL
SELECT store, 'store_days', 0, NULL FROM stores ANTI JOIN store_days USING (store)
