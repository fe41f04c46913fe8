-- uses: store_series
SELECT store, day_number::INT AS day_number, record_id, date, sales
FROM store_series WHERE day_number <= 90
