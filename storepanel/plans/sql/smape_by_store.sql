-- uses: scored_estimates
SELECT store, issuer, count(*) AS scored, avg(term) AS smape
FROM scored_estimates GROUP BY store, issuer
