-- uses: sales_lines
SELECT file_id, store, date, sales, customers, open, promo, school_holiday
FROM sales_lines WHERE outcome = 'accepted'
