try_strptime(regexp_extract(COLUMNS('^date_.*'), {{shared/date_pattern}}, 1),
    '%m/%d/%Y')::DATE AS "\0",
regexp_replace(
    trim(replace(
        COLUMNS('^(area_name|\w+_desc|mocodes|vict_sex|vict_descent|status|location|cross_street)$'),
        chr(160), ' '), ' '),
    '[\t-\r ]+', ' ', 'g') AS "\0"
