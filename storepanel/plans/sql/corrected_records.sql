-- uses: latest_reports
SELECT *, NULL::BIGINT AS report_id FROM store_days ANTI JOIN latest_reports USING (record_id)
UNION ALL
SELECT record_id, store, date, sales, customers, open, promo, state_holiday, school_holiday,
    report_id
FROM latest_reports WHERE withdrawn IS NOT TRUE
