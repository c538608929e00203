WITH cells AS (
    SELECT floor(round(lat * 10000) / 20)::BIGINT AS cell_y,
        floor(round(lon * 10000) / 20)::BIGINT AS cell_x, count(*) AS reports
    FROM stored_reports
    WHERE {{shared/is_located}}
    GROUP BY ALL
),
dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS node
    FROM cells
    WHERE reports >= (SELECT avg(reports) FROM cells)
),
edges AS MATERIALIZED (
    SELECT a.node AS src, b.node AS dst
    FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
)
SELECT d.cell_y, d.cell_x, d.reports, lowest.cell_y AS region_y, lowest.cell_x AS region_x,
    count(*) OVER region AS region_cells, (sum(d.reports) OVER region)::BIGINT AS region_reports
FROM dense d JOIN ({{shared/components}}) USING (node) JOIN dense lowest ON lowest.node = component
WINDOW region AS (PARTITION BY component)
