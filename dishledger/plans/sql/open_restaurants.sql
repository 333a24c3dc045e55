-- The open version of each restaurant.
-- uses: dim_restaurants
SELECT restaurant_id, restaurant_name, active_from AS restaurant_active_from
FROM dim_restaurants WHERE active_to = TIMESTAMP '2099-12-31'
