-- uses: records_per_store
SELECT
    count(num_records) AS count,
    avg(num_records::DOUBLE) AS mean,
    stddev_samp(num_records) AS std,
    min(num_records)::DOUBLE AS min,
    quantile_cont(num_records, 0.25) AS p25,
    quantile_cont(num_records, 0.5) AS p50,
    quantile_cont(num_records, 0.75) AS p75,
    max(num_records)::DOUBLE AS max
FROM records_per_store
