-- uses: current_site_orders
SELECT order_no, change_id, user_id, order_status, del_flag, pay_no, destination, create_time, pay_time, update_time
FROM current_site_orders
