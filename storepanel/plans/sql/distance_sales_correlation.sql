-- uses: distance_sales_points
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY store_type ORDER BY competition_distance)
            + (count(*) OVER (PARTITION BY store_type, competition_distance) - 1) / 2
            AS distance_rank,
        rank() OVER (PARTITION BY store_type ORDER BY sales)
            + (count(*) OVER (PARTITION BY store_type, sales) - 1) / 2 AS sales_rank
    FROM distance_sales_points JOIN (SELECT record_id, store FROM store_days) USING (record_id)
)
SELECT store_type, count(*) AS records, count(DISTINCT store) AS store_count,
    CASE WHEN count(DISTINCT competition_distance) > 1 AND count(DISTINCT sales) > 1
        THEN corr(competition_distance, sales) END AS linear_correlation,
    CASE WHEN count(DISTINCT competition_distance) > 1 AND count(DISTINCT sales) > 1
        THEN corr(distance_rank, sales_rank) END AS rank_correlation
FROM ranked GROUP BY store_type
