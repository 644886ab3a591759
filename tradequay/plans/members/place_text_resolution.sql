WITH names AS (
    SELECT true AS is_province, id, code, name, unnest(aliases) AS spelling FROM ref_rows WHERE kind = 'province'
    UNION ALL
    SELECT false, id, code, name, name FROM ref_rows WHERE kind = 'country'
), ranges AS (
    SELECT id AS range_id, trim(location, ' ') AS location, trim(detail, ' ') AS detail
    FROM ref_rows WHERE kind = 'ip_range'
), matched AS (
    SELECT range_id, is_province, code, name,
           nullif(trim(replace(location, spelling, ''), ' '), '') AS rest,
           CASE WHEN regexp_matches(detail, '公司|网络|电信|联通|移动|网通|铁通|DNS|服务器|信息|科技|互联') THEN NULL
                WHEN NOT is_province AND regexp_matches(detail, 'Telecom|Hosting|Cloud') THEN NULL
                ELSE nullif(detail, '') END AS town,
           NOT is_province AND NOT EXISTS (FROM ref_rows p WHERE kind = 'province' AND p.code = names.code) AS abroad
    FROM ranges
    LEFT JOIN names ON spelling <> '' AND contains(location, spelling) AND location NOT IN ('IANA', '保留地址', '本机地址')
    QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY is_province DESC, length(spelling) DESC, id, spelling) = 1
)
SELECT range_id,
       coalesce(nullif(code, ''), '未知') AS cntry_cd,
       coalesce(CASE WHEN is_province THEN nullif(name, '') WHEN abroad THEN rest END, '未知') AS prov,
       coalesce(CASE WHEN is_province THEN coalesce(rest, town) WHEN abroad THEN coalesce(town, rest) END, '未知') AS city
FROM matched
