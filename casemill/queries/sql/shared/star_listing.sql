SELECT * FROM members
UNION ALL SELECT 'crimereports', dr_no::TEXT, statusid, NULL FROM reports
UNION ALL SELECT 'crimereportcrimes', dr_no || ':' || crmcd, NULL, NULL FROM links
