-- uses: filled_records
SELECT * FROM filled_records WHERE record_id IN (260, 290, 621, 878)
