"""Record and table schemas: field types, defaults, keys and foreign keys."""
