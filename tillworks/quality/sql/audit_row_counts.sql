SELECT table_name, raw_rows AS row_count FROM ingest_raw_layer
