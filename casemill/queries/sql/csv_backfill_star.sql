WITH {{shared/empty_warehouse}},
records AS ({{shared/accepted_exports}}),
{{shared/loaded_star}}
{{shared/wide_reports}}
