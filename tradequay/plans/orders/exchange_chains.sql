WITH RECURSIVE walk AS (
    SELECT item_no, order_no, parent_no, [item_no] AS seen FROM order_lines WHERE parent_no <> ''
    UNION ALL
    SELECT walk.item_no, l.order_no, nullif(l.parent_no, ''), list_append(seen, l.item_no)
    FROM walk JOIN order_lines l ON l.item_no = walk.parent_no
    WHERE NOT list_contains(seen, l.item_no)
)
SELECT item_no,
       CASE WHEN parent_no IS NULL THEN 'ROOTED' WHEN list_contains(seen, parent_no) THEN 'CYCLE' ELSE 'ORPHAN' END
           AS state,
       if(parent_no IS NULL, seen[-1], NULL) AS root_item_no,
       if(parent_no IS NULL, order_no, NULL) AS root_order_no,
       if(parent_no IS NULL, len(seen) - 1, NULL) AS depth
FROM walk
QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY len(seen) DESC) = 1
