WITH records AS ({{shared/accepted_records}}),
orphans AS (
    (SELECT dr_no FROM stored_report_crimes UNION SELECT dr_no FROM ({{shared/mentions}}))
    EXCEPT SELECT dr_no FROM stored_reports
)
SELECT dr_no, 0::BIGINT AS victid, NULL::DATE AS daterptd, NULL::DATE AS dateocc,
    0::BIGINT AS timeocc, 0::BIGINT AS areaid, 0::BIGINT AS rptdistno, 0::BIGINT AS premisid,
    'unknown' AS premisdesc, 'unknown' AS location, 'none' AS crossstreet, 0::DOUBLE AS lat,
    0::DOUBLE AS lon, 'unknown' AS statusid, 'none' AS mocodes, 0::BIGINT AS weaponid,
    NULL::INT AS year, NULL::INT AS month, NULL::TEXT AS weekday, NULL::TEXT AS dayperiod,
    NULL::BOOLEAN AS isweekend, NULL::BOOLEAN AS hasweapon
FROM orphans
