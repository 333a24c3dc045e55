-- The sales fact after both runs.
-- uses: sales_by_run
SELECT * FROM sales_by_run
QUALIFY loaded_run = max(loaded_run) OVER (PARTITION BY order_key, product_id, product_active_from)
