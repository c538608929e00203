WITH events AS (SELECT * FROM stored_reports WHERE {{shared/is_located}} AND dateocc IS NOT NULL),
pairs AS (
    SELECT a.dr_no, a.days
    FROM (SELECT *, unnest(range(1, 15))::INT AS days FROM events) a
    JOIN events b ON b.dateocc = a.dateocc - a.days
    WHERE {{shared/metres_apart}} <= 200
)
SELECT dr_no, count(days) AS forerunners, min(days) AS days_since
FROM events LEFT JOIN pairs USING (dr_no)
GROUP BY dr_no
