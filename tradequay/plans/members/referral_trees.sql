WITH RECURSIVE walk AS (
    SELECT user_id, user_id AS upline, promoter_id, [user_id] AS seen FROM members
    UNION ALL
    SELECT walk.user_id, m.user_id, m.promoter_id, list_append(seen, m.user_id)
    FROM walk JOIN members m ON m.user_id = walk.promoter_id
    WHERE NOT list_contains(seen, m.user_id)
), rooted AS (
    SELECT walk.user_id, upline, len(seen) - 1 AS depth FROM walk ANTI JOIN members m ON m.user_id = walk.promoter_id
)
SELECT m.user_id, rooted.upline AS root_user_id, depth,
       (SELECT count(*) FROM members d WHERE d.promoter_id = m.user_id AND d.user_id <> m.user_id) AS direct_cnt,
       (SELECT count(*) - 1 FROM walk WHERE walk.upline = m.user_id) AS downline_cnt
FROM members m LEFT JOIN rooted USING (user_id)
