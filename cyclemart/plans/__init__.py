"""Pipeline orchestration: model lineage and the jobs that run the models end to end."""
