-- The product history after two runs. The second writes the rows that start or end after the cut-off.
-- uses: dim_products
SELECT *, CASE
    WHEN active_from > TIMESTAMP '2024-02-15' THEN 2
    WHEN active_to >= TIMESTAMP '2024-02-15' AND active_to != TIMESTAMP '2099-12-31' THEN 2
    ELSE 1
END AS loaded_run
FROM dim_products
