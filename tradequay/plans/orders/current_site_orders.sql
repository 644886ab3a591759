FROM site_orders QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY change_id DESC) = 1
