SELECT * FROM day_reports
WHERE store IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, report_id DESC) = 1
