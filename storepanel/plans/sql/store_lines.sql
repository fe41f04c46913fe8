-- uses: delivered_lines
WITH texts AS (
    SELECT file_id, position, len(fields) = len(header) AS complete,
        fields[list_position(header, 'Store')] AS store_text,
        fields[list_position(header, 'StoreType')] AS store_type_text,
        fields[list_position(header, 'Assortment')] AS assortment_text,
        fields[list_position(header, 'CompetitionDistance')] AS distance_text,
        fields[list_position(header, 'CompetitionOpenSinceMonth')] AS month_text,
        fields[list_position(header, 'CompetitionOpenSinceYear')] AS year_text
    FROM delivered_lines WHERE kind = 'stores'
), typed AS (
    SELECT *,
        CASE WHEN store_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(store_text AS BIGINT) END AS store,
        store_type_text AS store_type,
        assortment_text AS assortment,
        CASE WHEN distance_text SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            THEN try_cast(distance_text AS DOUBLE) END AS distance,
        CASE WHEN month_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(month_text AS INT) END AS month,
        CASE WHEN year_text SIMILAR TO '-?[0-9]+(\.0)?'
            THEN try_cast(year_text AS INT) END AS year
    FROM texts
)
SELECT *,
    CASE WHEN NOT complete THEN 'bad_field_count'
        WHEN (store IS NULL AND store_text IS NOT NULL)
            OR (distance IS NULL AND distance_text IS NOT NULL)
            OR (month IS NULL AND month_text IS NOT NULL)
            OR (year IS NULL AND year_text IS NOT NULL) THEN 'bad_value'
        WHEN store IS NULL THEN 'missing_key'
        ELSE 'accepted' END AS outcome
FROM typed
