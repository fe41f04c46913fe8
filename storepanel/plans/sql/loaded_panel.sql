-- uses: loaded_sales, loaded_stores
SELECT * EXCLUDE file_id, year(date)::INT AS year, month(date)::INT AS month,
    CASE WHEN competition_open_since_year BETWEEN 1 AND 9999
        THEN (date - make_date(competition_open_since_year, 1, 1))::INT END AS days_to_competitor
FROM loaded_sales JOIN loaded_stores USING (store)
