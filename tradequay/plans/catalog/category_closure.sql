WITH RECURSIVE nodes AS (
    SELECT id, parent_id FROM ref_rows WHERE kind = 'category'
), walk AS (
    SELECT id AS ctgy_id, parent_id, [id] AS seen FROM nodes
    UNION ALL
    SELECT ctgy_id, n.parent_id, list_append(seen, n.id)
    FROM walk JOIN nodes n ON n.id = walk.parent_id
    WHERE walk.parent_id NOT IN (0, 999999999) AND NOT list_contains(seen, n.id)
), ended AS (
    SELECT *, first_value(parent_id) OVER (PARTITION BY ctgy_id ORDER BY len(seen) DESC) AS last_parent FROM walk
)
SELECT ctgy_id,
       seen[-1] AS ancestor_id,
       len(seen) - 1 AS distance,
       CASE WHEN last_parent IN (0, 999999999) THEN 'ROOTED'
            WHEN last_parent IN (SELECT id FROM nodes) THEN 'CYCLE' ELSE 'ORPHAN' END AS state
FROM ended
