WITH attributes AS (
    SELECT store, store_type, assortment, competition_distance, competition_open_since_month,
        competition_open_since_year, NULL::BIGINT AS change_id
    FROM stores ANTI JOIN store_changes USING (store)
    UNION ALL
    SELECT store, store_type, assortment, competition_distance, competition_open_since_month,
        competition_open_since_year, change_id
    FROM store_changes
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT store, attributes.store_type, attributes.assortment,
    if(isnan(attributes.competition_distance), NULL, attributes.competition_distance)
        AS competition_distance,
    attributes.competition_open_since_month, attributes.competition_open_since_year,
    promo2, promo2_since_week, promo2_since_year, promo_interval, change_id
FROM attributes LEFT JOIN stores USING (store)
