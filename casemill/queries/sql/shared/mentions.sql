-- The filled offence slots of the relation `records`.
SELECT *
FROM (SELECT dr_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crmcd, seq FROM records)
WHERE crmcd <> 0
