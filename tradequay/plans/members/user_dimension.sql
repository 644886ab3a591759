-- uses: member_places
WITH first_signup AS (
    SELECT user_id, s.platform
    FROM members, unnest(signups) WITH ORDINALITY AS entries(s, n)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY s.create_time NULLS FIRST, n) = 1
)
SELECT user_id, user_name,
       CASE gender WHEN 0 THEN '男' WHEN 1 THEN '女' ELSE '未知' END AS gndr_cd,
       if(status = 0, 1, 0)::BIGINT AS usr_stat,
       (SELECT name FROM ref_rows WHERE kind = 'member_level' AND id = level_id) AS lvl_nm,
       coalesce(platform, 'EMAIL') AS reg_pltf_cd,
       (SELECT string_agg(tag, ',' ORDER BY tag) FROM unnest(tags) AS entries(tag)) AS usr_tag_list,
       coalesce((SELECT min(code) FROM ref_rows WHERE kind = 'country' AND code <> '' AND name_en = register_country),
                p.cntry_cd) AS cntry_cd,
       if(province <> '', province, p.prov) AS prov,
       if(m.city <> '', m.city, p.city) AS city,
       m.register_time
FROM members m LEFT JOIN first_signup USING (user_id) LEFT JOIN member_places p USING (user_id)
