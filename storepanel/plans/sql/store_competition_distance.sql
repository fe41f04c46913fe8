-- uses: panel
SELECT DISTINCT store, competition_distance, store_type FROM panel
