-- uses: panel
SELECT record_id, store, date, sales,
    isodow(date)::INT AS day_of_week, dayofyear(date)::INT AS day_of_year,
    if(promo = 1, 1, 0) AS is_promo, if(school_holiday = 1, 1, 0) AS is_school_holiday,
    coalesce(competition_distance, 200000) AS competition_distance,
    if(year >= competition_open_since_year, 1, 0) AS competitor_open,
    avg(open_sales) OVER (past RANGE BETWEEN 42 PRECEDING AND 42 PRECEDING) AS sales_lag_42,
    avg(open_sales) OVER (past RANGE BETWEEN 364 PRECEDING AND 364 PRECEDING) AS sales_lag_364,
    avg(open_sales) OVER (past RANGE BETWEEN 131 PRECEDING AND 42 PRECEDING) AS sales_mean_90
FROM (SELECT *, if(open = 1, sales, NULL) AS open_sales FROM panel)
WINDOW past AS (PARTITION BY store ORDER BY date - DATE '1970-01-01')
