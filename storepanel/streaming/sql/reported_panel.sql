-- uses: latest_reports
SELECT record_id, report_id, store, date, sales, customers, open, promo, state_holiday,
    school_holiday, store_type, year(date)::INT AS year, month(date)::INT AS month,
    CASE WHEN competition_open_since_year BETWEEN 1 AND 9999
        THEN (date - make_date(competition_open_since_year, 1, 1))::INT END AS days_to_competitor
FROM latest_reports JOIN stores USING (store) WHERE withdrawn IS NOT TRUE
