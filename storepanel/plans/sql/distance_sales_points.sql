-- uses: panel
SELECT record_id, store_type, competition_distance, sales
FROM panel
WHERE open = 1 AND store_type IS NOT NULL AND competition_distance IS NOT NULL AND sales IS NOT NULL
