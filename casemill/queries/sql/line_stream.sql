SELECT object AS value FROM ({{shared/export_objects}})
