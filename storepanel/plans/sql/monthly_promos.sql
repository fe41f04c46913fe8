-- uses: panel
SELECT year, month, count(*) AS count_promo
FROM panel WHERE promo = 1 GROUP BY year, month
