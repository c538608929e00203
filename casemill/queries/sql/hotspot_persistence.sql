WITH counts AS (
    SELECT {{shared/cell}}, date_trunc('quarter', dateocc)::DATE AS quarter, count(*) AS reports
    FROM stored_reports
    WHERE {{shared/is_located}} AND dateocc IS NOT NULL
    GROUP BY ALL
),
hot AS (SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY quarter ORDER BY reports DESC) <= 20),
islands AS (
    SELECT *, datediff('quarter', DATE '0001-01-01', quarter)
        - row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY quarter) AS island
    FROM hot
),
runs AS (
    SELECT cell_y, cell_x, count(*) AS length, min(quarter) AS first_hot, max(quarter) AS last_hot
    FROM islands
    GROUP BY cell_y, cell_x, island
)
SELECT cell_y, cell_x, sum(length)::INT AS hot_quarters, max(length)::INT AS longest_run,
    min(first_hot) AS first_hot, max(last_hot) AS last_hot,
    max(last_hot) = (SELECT max(quarter) FROM counts) AS still_hot
FROM runs
GROUP BY cell_y, cell_x
