-- uses: panel
SELECT column_name,
    CASE WHEN column_name IN ('record_id', 'store', 'sales', 'customers') THEN 'bigint'
        WHEN column_name IN ('state_holiday', 'store_type', 'assortment', 'promo_interval')
            THEN 'string'
        WHEN column_name = 'date' THEN 'date'
        WHEN column_name = 'competition_distance' THEN 'double'
        ELSE 'int' END AS data_type,
    non_null_count, (SELECT count(*) FROM panel) - non_null_count AS null_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM panel) ON COLUMNS(*)
    INTO NAME column_name VALUE non_null_count
)
