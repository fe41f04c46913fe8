-- uses: panel
WITH monthly AS (
    SELECT year, month, count(*) AS records,
        count(*) FILTER (promo = 1) / count(*) AS promo_share,
        count(*) FILTER (school_holiday = 1) / count(*) AS school_holiday_share,
        avg(customers) AS avg_customers
    FROM panel GROUP BY year, month
)
SELECT later.*, earlier.promo_share AS prior_promo_share,
    earlier.school_holiday_share AS prior_school_holiday_share,
    earlier.avg_customers AS prior_avg_customers
FROM monthly later
LEFT JOIN monthly earlier ON earlier.year = later.year - 1 AND earlier.month = later.month
