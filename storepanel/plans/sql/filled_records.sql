-- uses: panel
SELECT record_id, store, date, open, sales,
    coalesce(competition_distance, 200000) AS competition_distance,
    coalesce(competition_open_since_month, month) AS competition_open_since_month,
    coalesce(competition_open_since_year, year) AS competition_open_since_year
FROM panel
