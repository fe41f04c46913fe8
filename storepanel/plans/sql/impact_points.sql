-- uses: negative_impact_stores
SELECT store, competition_distance, impact_pct, impact_customers_pct,
    20 + 480 * (impact_customers_pct - low) / nullif(high - low, 0) AS marker_size
FROM (
    SELECT *, min(impact_customers_pct) OVER () AS low, max(impact_customers_pct) OVER () AS high
    FROM negative_impact_stores
)
WHERE competition_distance IS NOT NULL AND impact_customers_pct IS NOT NULL
