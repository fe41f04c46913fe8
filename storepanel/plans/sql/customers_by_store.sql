-- uses: panel
SELECT store,
    count(customers) AS count,
    round_even(avg(customers::DOUBLE) * 100, 0) / 100 AS mean,
    round_even(stddev_samp(customers) * 100, 0) / 100 AS std,
    min(customers)::DOUBLE AS min,
    round_even(quantile_cont(customers, 0.25) * 100, 0) / 100 AS p25,
    round_even(quantile_cont(customers, 0.5) * 100, 0) / 100 AS p50,
    round_even(quantile_cont(customers, 0.75) * 100, 0) / 100 AS p75,
    max(customers)::DOUBLE AS max,
    row_number() OVER (ORDER BY mean DESC NULLS LAST, store) AS mean_rank
FROM panel WHERE open = 1 GROUP BY store
