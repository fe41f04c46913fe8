-- uses: panel
SELECT store, competition_open_since_year,
    count(*) FILTER (year < competition_open_since_year) AS records_before, count(*) AS records
FROM panel GROUP BY store, competition_open_since_year HAVING records_before > 0
