SELECT item_no, strftime(touched, '%Y%m%d') AS ds,
       if(create_time::DATE = touched, 1, 0)::BIGINT AS is_created,
       if(update_time::DATE = touched, 1, 0)::BIGINT AS is_updated,
       order_no, goods_status
FROM order_lines, unnest(list_distinct([create_time::DATE, update_time::DATE])) AS days(touched)
