-- uses: panel
SELECT assortment,
    count(sales) AS count,
    round_even(avg(sales::DOUBLE) * 1000, 0) / 1000 AS mean,
    round_even(stddev_samp(sales) * 1000, 0) / 1000 AS std,
    min(sales)::DOUBLE AS min,
    round_even(quantile_cont(sales, 0.25) * 1000, 0) / 1000 AS p25,
    round_even(quantile_cont(sales, 0.5) * 1000, 0) / 1000 AS p50,
    round_even(quantile_cont(sales, 0.75) * 1000, 0) / 1000 AS p75,
    max(sales)::DOUBLE AS max
FROM panel WHERE assortment IS NOT NULL GROUP BY assortment
