-- The stored star after a first load, which equals the exported one.
-- uses: sales_star_export
SELECT * FROM sales_star_export
