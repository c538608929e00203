WITH records AS ({{shared/accepted_records}}),
versions AS (
    SELECT dr_no, seq,
        COLUMNS('^(dateocc|timeocc|victid|areaid|location|statusid|mocodes|weaponid)$')::TEXT
    FROM (SELECT * FROM ({{shared/report_versions}}) UNION ALL SELECT *, NULL FROM stored_reports)
)
SELECT seq AS record_id, field, dr_no, lag(new_value) OVER history AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR field IN (
    dateocc, timeocc, victid, areaid, location, statusid, mocodes, weaponid))
WINDOW history AS (PARTITION BY dr_no, field ORDER BY seq NULLS FIRST)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
