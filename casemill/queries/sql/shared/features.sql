year(dateocc)::INT AS year, month(dateocc)::INT AS month, dayname(dateocc) AS weekday,
{{shared/day_period}} AS dayperiod,
coalesce(isodow(dateocc) >= 6, false) AS isweekend, weaponid <> 0 AS hasweapon
