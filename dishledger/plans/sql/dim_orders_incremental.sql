-- The order dimension after both runs.
-- uses: orders_by_run
SELECT * FROM orders_by_run QUALIFY loaded_run = max(loaded_run) OVER (PARTITION BY order_key)
