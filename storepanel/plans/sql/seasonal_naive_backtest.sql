-- uses: panel
WITH kept AS (
    SELECT store, date, sales, isodow(date) AS weekday,
        unnest([DATE '2015-03-27', DATE '2015-05-08', DATE '2015-06-19']) AS cutoff
    FROM panel WHERE open = 1 AND sales IS NOT NULL
), forecasts AS (
    SELECT store, cutoff, weekday, avg(sales) AS forecast
    FROM kept WHERE date BETWEEN cutoff - 55 AND cutoff GROUP BY ALL
)
SELECT store, cutoff, count(forecast) AS scored, count(*) - count(forecast) AS skipped,
    avg(coalesce(200 * abs(forecast - sales) / nullif(abs(forecast) + abs(sales), 0), 0))
        FILTER (forecast IS NOT NULL) AS smape
FROM kept LEFT JOIN forecasts USING (store, cutoff, weekday)
WHERE date BETWEEN cutoff + 1 AND cutoff + 42 GROUP BY store, cutoff
