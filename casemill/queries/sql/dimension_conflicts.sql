WITH records AS ({{shared/accepted_records}}),
labels AS (
    SELECT table_name, row_key, label, count(*) AS uses, max(seq) AS last_use
    FROM ({{shared/record_members}})
    WHERE row_key IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, row_key, count(*) AS variants, sum(uses)::BIGINT AS records,
    first(label ORDER BY uses DESC, last_use DESC) AS commonest_label,
    first(label ORDER BY last_use DESC) AS latest_label
FROM labels
GROUP BY ALL
HAVING count(*) > 1
