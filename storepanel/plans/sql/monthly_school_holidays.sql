-- uses: panel
SELECT year, month, count(*) AS count_school_holiday
FROM panel WHERE school_holiday = 1 GROUP BY year, month
