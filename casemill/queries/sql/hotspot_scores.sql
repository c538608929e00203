WITH cells AS (
    SELECT *, count(*) OVER () AS n, avg(reports) OVER () AS m, stddev_pop(reports) OVER () AS s
    FROM ({{shared/cell_counts}})
),
blocks AS (
    SELECT a.*, count(*) AS w, sum(b.reports)::BIGINT AS block_reports
    FROM cells a JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, reports, w::INT AS block_cells, block_reports,
    if(s > 0 AND w < n, (block_reports - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), NULL)
        AS score,
    coalesce(score >= 1.96, false) AS is_hot
FROM blocks
