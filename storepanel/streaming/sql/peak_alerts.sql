SELECT DISTINCT report_id, record_id, store, date, sales, promo, store_type, remark
FROM day_reports JOIN stores USING (store)
WHERE sales > 17000 AND withdrawn IS NOT TRUE AND date IS NOT NULL
