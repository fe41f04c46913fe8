-- uses: store_lines
SELECT store, file_id, store_type, assortment, distance AS competition_distance,
    month AS competition_open_since_month, year AS competition_open_since_year
FROM store_lines WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY store ORDER BY file_id DESC, position DESC) = 1
