-- The orders whose latest version is closed.
-- uses: latest_orders
SELECT * FROM latest_orders WHERE upper(final_status) = 'CLOSED'
