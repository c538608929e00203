-- The lowest node that each node reaches over the relation `edges`, which runs both ways.
WITH RECURSIVE labels(node, component) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM edges
    UNION ALL
    SELECT e.dst, min(changed.component)
    FROM labels changed
    JOIN edges e ON e.src = changed.node
    JOIN recurring.labels known ON known.node = e.dst
    WHERE changed.component < known.component
    GROUP BY e.dst
)
SELECT * FROM labels
