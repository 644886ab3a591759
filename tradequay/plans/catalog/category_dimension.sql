WITH RECURSIVE nodes AS (
    FROM ref_rows WHERE kind = 'category'
), tree AS (
    SELECT id, code, [id] AS ids, [name] AS names FROM nodes WHERE parent_id IN (0, 999999999)
    UNION ALL
    SELECT n.id, n.code, list_append(ids, n.id), list_append(names, n.name)
    FROM nodes n JOIN tree ON n.parent_id = tree.id
    WHERE len(ids) < 4 AND n.parent_id NOT IN (0, 999999999)
)
SELECT id AS ctgy_id,
       len(ids) AS ctgy_lvl,
       (NOT EXISTS (FROM nodes child WHERE child.parent_id = tree.id))::BIGINT AS is_leaf,
       ids[1] AS lvl1_ctgy_id, names[1] AS lvl1_ctgy_nm,
       ids[least(2, len(ids))] AS lvl2_ctgy_id, names[least(2, len(ids))] AS lvl2_ctgy_nm,
       ids[least(3, len(ids))] AS lvl3_ctgy_id, names[least(3, len(ids))] AS lvl3_ctgy_nm,
       ids[-1] AS lvl4_ctgy_id, names[-1] AS lvl4_ctgy_nm,
       coalesce(code, '-99') AS cstm_hs_cd
FROM tree
