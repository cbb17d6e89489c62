SELECT DISTINCT order_id, show_id, buyer_id,
       CAST(order_gmv_usd * 0.01 AS DECIMAL(38, 2)) AS order_gmv,
       order_number_items - order_number_items_giveaway AS nz_order_items,
       order_number_items_giveaway > 0 AS is_giveaway_order
FROM show_orders
