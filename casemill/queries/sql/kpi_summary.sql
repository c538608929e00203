SELECT count(*) AS reports, count(DISTINCT areaid) AS areas,
    min(dateocc) AS first_date, max(dateocc) AS last_date,
    avg(hasweapon::INT) AS weapon_share, avg(isweekend::INT) AS weekend_share
FROM (SELECT *, {{shared/features}} FROM stored_reports)
