-- uses: competitor_impact, event_window_after_changes
WITH revised AS (
    SELECT store,
        round_even((avg(mean_sales) FILTER (month_offset >= 0)
            / nullif(avg(mean_sales) FILTER (month_offset < 0), 0) - 1) * 100 * 100, 0) / 100
            AS new_impact_pct
    FROM event_window_after_changes GROUP BY store
)
SELECT store, impact_pct AS old_impact_pct, new_impact_pct,
    CASE WHEN impact_pct IS NULL THEN 'added' WHEN new_impact_pct IS NULL THEN 'dropped'
        WHEN impact_pct = new_impact_pct THEN 'same' ELSE 'revised' END AS status
FROM competitor_impact FULL JOIN revised USING (store)
WHERE impact_pct IS NOT NULL OR new_impact_pct IS NOT NULL
