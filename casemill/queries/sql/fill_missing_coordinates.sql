WITH reports AS (
    SELECT *, {{shared/address}} AS address, {{shared/is_located}} AS is_located FROM stored_reports
),
usual AS (
    SELECT address, lat, lon, count(*) AS support
    FROM reports
    WHERE is_located
    GROUP BY address, lat, lon
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lat, lon) = 1
)
SELECT dr_no, usual.lat, usual.lon, coalesce(support, 0) AS support
FROM reports LEFT JOIN usual USING (address)
WHERE NOT is_located
