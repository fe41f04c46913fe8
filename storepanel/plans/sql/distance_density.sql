-- uses: store_competition_distance
WITH observed AS (
    SELECT store_type, competition_distance AS v FROM store_competition_distance
    WHERE store_type IS NOT NULL AND competition_distance IS NOT NULL
), bandwidths AS (
    SELECT store_type, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM observed GROUP BY store_type HAVING count(DISTINCT v) > 1
), grid AS (
    SELECT store_type, h, grid_index, low - 3 * h + (high - low + 6 * h) * grid_index / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM bandwidths)
)
SELECT store_type, grid_index, x,
    sum(exp(-pow((x - v) / h, 2) / 2)) / ((SELECT count(*) FROM observed) * h * sqrt(2 * pi()))
        AS density
FROM grid JOIN observed USING (store_type) GROUP BY store_type, grid_index, x, h
