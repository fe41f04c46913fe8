-- uses: scored_estimates
SELECT issuer, ((date - issued_on) // 7)::INT AS lead_weeks, count(*) AS scored,
    count(*) FILTER (estimate > actual) AS too_high, count(*) FILTER (estimate < actual) AS too_low,
    avg(term) AS smape
FROM scored_estimates WHERE issued_on <= date GROUP BY issuer, lead_weeks
