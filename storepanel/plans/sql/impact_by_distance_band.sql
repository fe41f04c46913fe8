-- uses: competitor_impact
SELECT
    CASE WHEN isnan(stores.competition_distance) IS NOT FALSE THEN 'unknown'
        WHEN stores.competition_distance < 1000 THEN 'near'
        WHEN stores.competition_distance < 5000 THEN 'middle'
        ELSE 'far' END AS distance_band,
    count(*) AS store_count, count(*) FILTER (impact_pct < 0) AS hurt_stores,
    avg(impact_pct) AS mean_impact_pct, min(impact_pct) AS worst_impact_pct
FROM competitor_impact JOIN stores USING (store)
WHERE impact_pct IS NOT NULL GROUP BY distance_band
