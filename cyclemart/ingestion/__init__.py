"""Ingest each file once from the export server into the raw tables, and monitor deliveries."""
