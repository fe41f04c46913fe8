-- uses: later_competitor_stores
SELECT * FROM store_days SEMI JOIN later_competitor_stores USING (store)
