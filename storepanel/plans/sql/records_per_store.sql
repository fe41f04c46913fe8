-- uses: panel
SELECT store, count(sales) AS num_records FROM panel GROUP BY store
