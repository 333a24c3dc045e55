-- The streamed sales fact, which equals the one loaded at once.
-- uses: fact_product_sales
SELECT * FROM fact_product_sales
