{{clean_typed_records}}
