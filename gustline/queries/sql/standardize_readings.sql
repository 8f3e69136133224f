SELECT * EXCLUDE (raw) FROM typed_records
