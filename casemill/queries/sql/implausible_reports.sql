SELECT dr_no, unnest(list_filter([
    if(dateocc IS NULL OR daterptd IS NULL, 'no_date', NULL),
    if(daterptd < dateocc, 'reported_early', NULL),
    if(NOT {{shared/is_clock_time}}, 'bad_time', NULL),
    if(lat = 0 OR lon = 0, 'no_position', NULL),
    if(abs(lat) > 90 OR abs(lon) > 180, 'bad_position', NULL),
    if(areaid > 0 AND rptdistno > 0 AND rptdistno // 100 <> areaid, 'wrong_district', NULL)
], lambda rule: rule IS NOT NULL)) AS rule
FROM stored_reports
