WITH texts AS (
    SELECT volume FROM order_lines UNION SELECT volume FROM dropship_lines
), sizes AS (
    SELECT volume,
           try_cast(string_split(regexp_extract(volume, '[0-9.]+\*[0-9.]+\*[0-9.]+'), '*') AS DECIMAL(20, 4)[]) AS size
    FROM texts
)
SELECT volume, try_cast(size[1] * size[2] * size[3] AS DECIMAL(18, 4)) AS line_vol FROM sizes
