-- uses: competitor_timeline
SELECT store, year_month, month_ordinal, competition_distance
FROM competitor_timeline WHERE is_turning_point
