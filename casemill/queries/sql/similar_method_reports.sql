WITH sets AS (
    SELECT dr_no, areaid, dateocc, {{shared/method_codes}} AS codes
    FROM stored_reports
    WHERE areaid <> 0
),
uses AS (
    SELECT dr_no, areaid, dateocc, len(codes) AS size, unnest(codes) AS code
    FROM sets
    WHERE len(codes) >= 4
)
SELECT a.dr_no AS dr_no_a, b.dr_no AS dr_no_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b USING (areaid, code)
WHERE a.dr_no < b.dr_no AND abs(a.dateocc - b.dateocc) <= 30
GROUP BY a.dr_no, b.dr_no, a.size, b.size
HAVING similarity >= 0.8
