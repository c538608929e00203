WITH RECURSIVE uses AS (SELECT dr_no, unnest({{shared/method_codes}}) AS code FROM stored_reports),
totals AS (SELECT count(DISTINCT dr_no) AS n, greatest(5, ceil(n / 1000)) AS needed FROM uses),
occurrences AS (
    SELECT dr_no, code AS mocodes, code AS last_code, 1 AS set_size FROM uses
    UNION ALL
    SELECT dr_no, mocodes || ' ' || code, code, set_size + 1
    FROM occurrences JOIN uses USING (dr_no)
    WHERE code > last_code AND set_size < 5
    QUALIFY count(*) OVER (PARTITION BY mocodes, code) >= (SELECT needed FROM totals)
)
SELECT mocodes, set_size, count(*) AS reports, count(*) / (SELECT n FROM totals) AS support
FROM occurrences
WHERE set_size >= 2
GROUP BY mocodes, set_size
