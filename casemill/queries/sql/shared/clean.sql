-- The relation `raw`, whose rows have a `seq` and a `received_at`, with the wire fields cleaned.
SELECT
    seq,
    received_at,
    coalesce(try_cast(regexp_extract(
        COLUMNS('^(dr_no|time_occ|area|rpt_dist_no|part_1_2|crm_cd(_\d)?|victid|\w+_cd)$'),
        '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS BIGINT), 0) AS "\0",
    coalesce(try_cast(regexp_extract(COLUMNS('^(lat|lon)$'), {{shared/double_pattern}}, 1)
        AS DOUBLE), 0) AS "\0",
    try_strptime(regexp_extract(COLUMNS('^date_.*'), {{shared/date_pattern}}, 1),
        '%m/%d/%Y')::DATE AS "\0",
    regexp_replace(
        trim(replace(COLUMNS('^(area_name|(crm_cd|premis|status)_desc|status|location)$'),
            chr(160), ' '), ' '),
        '[\t-\r ]+', ' ', 'g') AS "\0",
    regexp_replace(
        trim(replace(coalesce(COLUMNS('^(mocodes|weapon_desc|cross_street)$'), 'none'),
            chr(160), ' '), ' '),
        '[\t-\r ]+', ' ', 'g') AS "\0"
FROM raw
