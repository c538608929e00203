WITH {{shared/empty_warehouse}},
records AS ({{shared/accepted_records}}),
{{shared/loaded_star}}
{{shared/star_listing}}
