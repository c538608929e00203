SELECT table_name, row_key, label, part1_2::TEXT AS part1_2
FROM ({{shared/record_members}})
WHERE row_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY table_name, row_key)
