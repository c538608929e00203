WITH cases AS (
    SELECT crmcd, {{shared/method_codes}} AS codes
    FROM stored_report_crimes JOIN stored_reports USING (dr_no)
),
uses AS (SELECT crmcd, unnest(codes) AS mocode FROM cases),
totals AS (SELECT crmcd, count(*) AS total FROM cases WHERE len(codes) > 0 GROUP BY crmcd)
SELECT crmcd, mocode,
    (row_number() OVER (PARTITION BY crmcd ORDER BY count(*) DESC, mocode))::INT AS position,
    count(*) AS reports, count(*) / total AS share
FROM uses JOIN totals USING (crmcd)
GROUP BY crmcd, mocode, total
QUALIFY position <= 5
