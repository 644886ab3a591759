WITH fallback(ccy_cd, fixed) AS (
    VALUES ('TRY', 0.164), ('COP', 0.0019), ('DKK', 1.11), ('NOK', 0.701), ('AED', 1.855), ('ARS', 0.0049),
           ('CLP', 0.0076), ('CZK', 0.329), ('HUF', 0.0226), ('PEN', 1.984), ('UYU', 0.171)
), latest AS (
    SELECT *, coalesce(upper(code), '未知') AS ccy_cd
    FROM ref_rows
    WHERE kind = 'fx_rate'
    QUALIFY row_number() OVER (PARTITION BY ccy_cd ORDER BY update_time DESC NULLS LAST, id DESC) = 1
)
SELECT ccy_cd,
       id AS rate_id,
       CAST(CASE WHEN public_fx_rate > 0 THEN public_fx_rate WHEN follow_rate > 0 THEN follow_rate
                 WHEN rate > 0 THEN rate ELSE coalesce(fixed, 0) END AS DECIMAL(18, 6)) AS pref_rate,
       CASE WHEN public_fx_rate > 0 THEN 'PUB' WHEN follow_rate > 0 THEN 'FIN' WHEN rate > 0 THEN 'RATE'
            WHEN fixed IS NOT NULL THEN 'FALLBACK' ELSE 'NONE' END AS rate_src_cd
FROM latest LEFT JOIN fallback USING (ccy_cd)
