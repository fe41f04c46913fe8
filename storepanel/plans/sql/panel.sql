SELECT store_days.*, store_type, assortment,
    if(isnan(competition_distance), NULL, competition_distance) AS competition_distance,
    competition_open_since_month, competition_open_since_year,
    promo2, promo2_since_week, promo2_since_year, promo_interval,
    year(date)::INT AS year, month(date)::INT AS month,
    CASE WHEN competition_open_since_year BETWEEN 1 AND 9999
        THEN (date - make_date(competition_open_since_year, 1, 1))::INT END AS days_to_competitor
FROM store_days JOIN stores USING (store)
