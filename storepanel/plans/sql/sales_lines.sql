-- uses: delivered_lines
WITH texts AS (
    SELECT file_id, position, len(fields) = len(header) AS complete,
        fields[list_position(header, 'Store')] AS store_text,
        fields[list_position(header, 'Date')] AS date_text,
        fields[list_position(header, 'Sales')] AS sales_text,
        fields[list_position(header, 'Customers')] AS customers_text,
        fields[list_position(header, 'Open')] AS open_text,
        fields[list_position(header, 'Promo')] AS promo_text,
        fields[list_position(header, 'SchoolHoliday')] AS school_holiday_text
    FROM delivered_lines WHERE kind = 'sales'
), typed AS (
    SELECT *,
        CASE WHEN store_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(store_text AS BIGINT) END AS store,
        CASE WHEN date_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(date_text AS DATE) END AS date,
        CASE WHEN sales_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(sales_text AS BIGINT) END AS sales,
        CASE WHEN customers_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(customers_text AS BIGINT) END AS customers,
        CASE WHEN open_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(open_text AS INT) END AS open,
        CASE WHEN promo_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(promo_text AS INT) END AS promo,
        CASE WHEN school_holiday_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(school_holiday_text AS INT) END AS school_holiday
    FROM texts
)
SELECT *,
    CASE WHEN NOT complete THEN 'bad_field_count'
        WHEN (store IS NULL AND store_text IS NOT NULL)
            OR (date IS NULL AND date_text IS NOT NULL)
            OR (sales IS NULL AND sales_text IS NOT NULL)
            OR (customers IS NULL AND customers_text IS NOT NULL)
            OR (open IS NULL AND open_text IS NOT NULL)
            OR (promo IS NULL AND promo_text IS NOT NULL)
            OR (school_holiday IS NULL AND school_holiday_text IS NOT NULL) THEN 'bad_value'
        WHEN store IS NULL OR date IS NULL THEN 'missing_key'
        ELSE 'accepted' END AS outcome
FROM typed
