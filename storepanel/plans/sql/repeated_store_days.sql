SELECT store, date, count(*) AS records,
    count(DISTINCT (sales, customers, open, promo, state_holiday, school_holiday)) AS versions,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM store_days GROUP BY store, date HAVING count(*) > 1
