-- uses: panel
SELECT record_id, store, date, sales, customers, open, promo, state_holiday, school_holiday,
    store_type
FROM panel WHERE sales > 17000
