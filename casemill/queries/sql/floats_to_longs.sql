SELECT {{shared/export_fields}}
FROM (
    SELECT * EXCLUDE (premis_cd, weapon_used_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4),
        coalesce(try_cast(trunc(COLUMNS('^(premis_cd|weapon_used_cd|crm_cd_\d)$')) AS BIGINT), 0)
            AS "\0"
    FROM typed_reports
)
