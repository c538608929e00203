WITH events AS (
    SELECT dr_no, crmcd, dateocc, lat, lon
    FROM stored_reports JOIN stored_report_crimes USING (dr_no)
    WHERE {{shared/is_located}}
),
edges AS MATERIALIZED (
    SELECT DISTINCT a.dr_no AS src, b.dr_no AS dst
    FROM (SELECT *, unnest(range(-7, 8))::INT AS days FROM events) a
    JOIN events b ON b.crmcd = a.crmcd AND b.dateocc = a.dateocc + a.days
    WHERE a.dr_no <> b.dr_no AND {{shared/metres_apart}} <= 300
)
SELECT dr_no, component AS series_id, count(*) OVER series AS series_size,
    min(dateocc) OVER series AS first_date, max(dateocc) OVER series AS last_date
FROM ({{shared/components}}) JOIN stored_reports ON dr_no = node
WINDOW series AS (PARTITION BY component)
