WITH day_counts AS (
    SELECT count(*) AS checked,
        count(*) FILTER (store NOT IN (SELECT store FROM stores)) AS unknown_store,
        count(*) - count(DISTINCT (store, date)) AS repeated_store_date,
        count(*) FILTER (sales IS NULL OR customers IS NULL OR open IS NULL OR promo IS NULL
            OR school_holiday IS NULL) AS missing_value,
        count(*) FILTER (open NOT IN (0, 1) OR promo NOT IN (0, 1)
            OR school_holiday NOT IN (0, 1)) AS bad_flag,
        count(*) FILTER (sales < 0 OR customers < 0) AS negative_value,
        count(*) FILTER (open = 0 AND sales > 0) AS closed_with_sales,
        count(*) FILTER (open = 1 AND sales = 0) AS open_without_sales
    FROM store_days
), store_counts AS (
    SELECT count(*) AS checked,
        count(*) FILTER (store NOT IN (SELECT store FROM store_days)) AS no_records,
        count(*) FILTER (isnan(competition_distance) IS NOT FALSE) AS missing_distance,
        count(*) FILTER (competition_open_since_month IS NULL
            OR competition_open_since_year IS NULL) AS missing_opening,
        count(*) FILTER (competition_open_since_month NOT BETWEEN 1 AND 12) AS bad_month
    FROM stores
)
SELECT rule, checked, failed
FROM (UNPIVOT day_counts ON COLUMNS(* EXCLUDE checked) INTO NAME rule VALUE failed)
UNION ALL
SELECT rule, checked, failed
FROM (UNPIVOT store_counts ON COLUMNS(* EXCLUDE checked) INTO NAME rule VALUE failed)
