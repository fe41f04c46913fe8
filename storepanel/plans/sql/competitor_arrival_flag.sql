-- uses: panel
SELECT record_id, store, date, days_to_competitor,
    coalesce(days_to_competitor >= 0
        AND bool_or(year < competition_open_since_year) OVER (PARTITION BY store), false)::INT
        AS competitor_arrived
FROM panel
