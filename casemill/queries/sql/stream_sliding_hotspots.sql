WITH records AS ({{shared/accepted_records}}),
windows AS (
    SELECT dateocc - unnest(range(7))::INT AS window_start, {{shared/cell}}
    FROM ({{shared/latest_reports}})
    WHERE dateocc IS NOT NULL AND {{shared/is_located}}
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, cell_y, cell_x))::INT
        AS position,
    cell_y, cell_x, count(*) AS reports
FROM windows
GROUP BY window_start, cell_y, cell_x
QUALIFY position <= 5
