-- uses: sales_lines, store_lines
WITH added AS (
    SELECT kind, file_id, position,
        [CASE WHEN text SIMILAR TO '-?[0-9]+(\.0)?' THEN try_cast(text AS INT) END FOR text IN [
            fields[list_position(header, name)]
            FOR name IN ['DayOfWeek', 'Promo2', 'Promo2SinceWeek', 'Promo2SinceYear']]] AS numbers,
        fields[list_position(header, 'StateHoliday')] AS state_holiday,
        fields[list_position(header, 'PromoInterval')] AS promo_interval,
        fields[list_position(header, 'Comment')] AS comment
    FROM delivered_lines
), winners AS (
    SELECT * FROM store_lines JOIN added USING (file_id, position)
    WHERE kind = 'stores' AND outcome = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY file_id DESC, position DESC) = 1
)
SELECT store, date, sales, customers, open, promo, school_holiday,
    added.numbers[1] AS day_of_week, added.state_holiday, added.comment AS sales_comment,
    store_type, assortment, distance AS competition_distance,
    month AS competition_open_since_month, year AS competition_open_since_year,
    winners.numbers[2] AS promo2, winners.numbers[3] AS promo2_since_week,
    winners.numbers[4] AS promo2_since_year, winners.promo_interval,
    winners.comment AS store_comment
FROM sales_lines JOIN added USING (file_id, position) JOIN winners USING (store)
WHERE added.kind = 'sales' AND sales_lines.outcome = 'accepted'
