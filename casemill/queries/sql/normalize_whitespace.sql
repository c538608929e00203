SELECT record_id, regexp_replace(
    trim(replace(COLUMNS('^(area_name|\w+_desc|mocodes|status|location|cross_street)$'),
        chr(160), ' '), ' '),
    '[\t-\r ]+', ' ', 'g') AS "\0"
FROM raw_reports
