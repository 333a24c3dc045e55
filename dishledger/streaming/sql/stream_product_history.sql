-- The streamed product history, which equals the one loaded at once.
-- uses: dim_products
SELECT * FROM dim_products
