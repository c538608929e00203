SELECT DISTINCT crm_cd AS crmcd, crm_cd_desc AS crmcddesc, part_1_2 AS part1_2
FROM ({{shared/cleaned_records}})
