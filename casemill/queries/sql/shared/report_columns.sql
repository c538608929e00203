dr_no, victid, date_rptd AS daterptd, date_occ AS dateocc, time_occ AS timeocc, area AS areaid,
rpt_dist_no AS rptdistno, premis_cd AS premisid, premis_desc AS premisdesc, location,
cross_street AS crossstreet, lat, lon, status AS statusid, mocodes, weapon_used_cd AS weaponid
