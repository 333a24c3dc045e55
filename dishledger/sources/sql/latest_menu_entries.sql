-- The menu entries of each restaurant's latest version.
-- uses: menu_entries, latest_restaurants
SELECT * FROM menu_entries SEMI JOIN latest_restaurants USING (object_id, update_ts)
