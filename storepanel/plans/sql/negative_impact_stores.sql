-- uses: competitor_impact
SELECT store, row_number() OVER (ORDER BY impact_pct, store) AS impact_rank,
    competition_distance, impact_pct, impact_customers_pct
FROM competitor_impact WHERE impact_pct < 0
