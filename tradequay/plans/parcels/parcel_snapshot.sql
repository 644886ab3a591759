-- uses: parcel_country_resolution
WITH goods AS (
    SELECT package_no, count(*) AS item_cnt,
           sum(coalesce(round(write_price, 4) * nums, 0) - coalesce(round(discount_amount, 4), 0)) AS amount
    FROM order_lines, unnest(package_nos) AS entries(package_no)
    GROUP BY package_no
), declared AS (
    SELECT package_no, coalesce(string_agg(d.name_en, ',' ORDER BY d.name_en), '') AS names,
           sum(d.nums) AS units, sum(d.amount) AS amount
    FROM parcels, unnest(declarations) AS entries(d)
    GROUP BY package_no
), track AS (
    SELECT package_no, t.pick_time, t.delivery_time
    FROM parcels, unnest(tracks) WITH ORDINALITY AS entries(t, n)
    WHERE t.del_flag = 0
    QUALIFY row_number() OVER (PARTITION BY package_no ORDER BY t.update_time DESC NULLS LAST, n DESC) = 1
)
SELECT package_no,
       trim(regexp_extract(logistic, '^[^|｜]*'), ' ') AS exprs_nm,
       nullif(trim(regexp_extract(line_name, '^[^|｜]*'), ' '), '') AS line_nm,
       rcv_cntry_cd,
       item_cnt,
       coalesce(goods.amount, 0)::DECIMAL(18, 4) AS pkg_item_amt,
       coalesce(names, 'UNKNOWN') AS dcl_en_nm_list,
       coalesce(units, 0)::BIGINT AS dcl_item_cnt,
       coalesce(declared.amount, 0)::DECIMAL(18, 4) AS dcl_amt,
       if(track.pick_time > 0, date_trunc('second', epoch_ms(track.pick_time)), NULL) AS pick_time,
       if(delivery_time > 0, date_trunc('second', epoch_ms(delivery_time)), NULL) AS trk_dly_time,
       user_name,
       w.name AS wh_nm
FROM parcels
JOIN parcel_country_resolution USING (package_no)
LEFT JOIN goods USING (package_no)
LEFT JOIN declared USING (package_no)
LEFT JOIN track USING (package_no)
LEFT JOIN members USING (user_id)
LEFT JOIN ref_rows w ON w.kind = 'warehouse' AND w.id = storage_id
