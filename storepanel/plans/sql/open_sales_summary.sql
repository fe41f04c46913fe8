-- uses: panel
SELECT
    count(sales) AS count,
    round_even(avg(sales::DOUBLE) * 100, 0) / 100 AS mean,
    round_even(stddev_samp(sales) * 100, 0) / 100 AS std,
    min(sales)::DOUBLE AS min,
    round_even(quantile_cont(sales, 0.25) * 100, 0) / 100 AS p25,
    round_even(quantile_cont(sales, 0.5) * 100, 0) / 100 AS p50,
    round_even(quantile_cont(sales, 0.75) * 100, 0) / 100 AS p75,
    max(sales)::DOUBLE AS max
FROM panel WHERE open = 1
