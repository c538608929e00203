-- The stored members, then the defaults, then placeholders for what the relation `records` uses.
WITH used AS (
    SELECT 'areas' AS table_name, area::TEXT AS row_key FROM records
    UNION SELECT 'status', coalesce(status, 'unknown') FROM records
    UNION SELECT 'weapons', weapon_used_cd::TEXT FROM records
    UNION SELECT 'crimes', crmcd::TEXT FROM ({{shared/mentions}})
),
candidates AS (
    SELECT *, 'stored' AS origin, 1 AS precedence FROM ({{shared/stored_members}})
    UNION ALL
    SELECT *, NULL, NULL, 'default', 2
    FROM (VALUES ('areas', '0'), ('weapons', '0'), ('crimes', '0'), ('status', 'unknown'))
    UNION ALL
    SELECT *, 'unknown', if(table_name = 'crimes', 'unknown', NULL), 'placeholder', 3 FROM used
)
SELECT * EXCLUDE (precedence)
FROM candidates
QUALIFY precedence = min(precedence) OVER (PARTITION BY table_name, row_key)
