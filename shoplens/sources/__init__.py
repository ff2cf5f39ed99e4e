"""Reading and writing tables: declared schemas, catalog ingest, run folders, upserts, CSV and JDBC."""
