WITH RECURSIVE located AS (
    SELECT dr_no, lat, lon, {{shared/cell}} FROM stored_reports WHERE {{shared/is_located}}
),
centres AS (
    SELECT 0 AS step, (row_number() OVER (ORDER BY count(*) DESC, cell_y, cell_x))::INT AS centre_id,
        avg(lat) AS lat, avg(lon) AS lon, 0::BIGINT AS reports
    FROM located
    GROUP BY cell_y, cell_x
    QUALIFY centre_id <= 12
    UNION ALL
    SELECT c.step + 1, centre_id, coalesce(avg(a.lat), c.lat), coalesce(avg(a.lon), c.lon),
        count(a.dr_no)
    FROM centres c
    LEFT JOIN (
        SELECT r.*, (
            SELECT first(centre_id ORDER BY pow(r.lat - n.lat, 2) + pow(r.lon - n.lon, 2), centre_id)
            FROM centres n
        ) AS centre_id
        FROM located r
    ) a USING (centre_id)
    WHERE c.step < 10
    GROUP BY c.step, centre_id, c.lat, c.lon
)
SELECT centre_id, lat, lon, reports FROM centres WHERE step = 10
