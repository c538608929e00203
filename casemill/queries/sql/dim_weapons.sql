SELECT DISTINCT weapon_used_cd AS weaponid, weapon_desc AS weapondesc
FROM ({{shared/cleaned_records}})
