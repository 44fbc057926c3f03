"""Storage layer: manage Parquet tables on shared storage so that interrupted jobs can be safely rerun."""
