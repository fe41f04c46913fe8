-- uses: panel
SELECT record_id, store, date, open, sales,
    competition_distance, competition_open_since_month, competition_open_since_year
FROM panel WHERE competition_distance IS NULL
