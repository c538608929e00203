WITH located AS (SELECT dr_no, lat, lon FROM stored_reports WHERE {{shared/is_located}}),
neighbours AS MATERIALIZED (
    SELECT a.dr_no AS src, b.dr_no AS dst
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.0014 AND a.lat + 0.0014
    WHERE {{shared/metres_apart}} <= 150
),
core AS (
    SELECT src FROM neighbours GROUP BY src
    HAVING count(*) >= (SELECT greatest(5, ceil(count(*) / 2000)) FROM located)
),
edges AS MATERIALIZED (
    SELECT * FROM neighbours WHERE src IN (SELECT src FROM core) AND dst IN (SELECT src FROM core)
)
SELECT src AS dr_no,
    CASE WHEN bool_or(node = src) THEN 'core' WHEN count(node) > 0 THEN 'border'
         ELSE 'noise' END AS kind,
    min(component) AS cluster_id
FROM neighbours LEFT JOIN ({{shared/components}}) ON node = dst
GROUP BY src
