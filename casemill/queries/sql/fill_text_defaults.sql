SELECT record_id, coalesce(mocodes, 'none') AS mocodes,
    coalesce(weapon_desc, 'none') AS weapon_desc, coalesce(cross_street, 'none') AS cross_street
FROM raw_reports
