"""Point-in-time features for churn models.

Every function takes DataFrames with a ``snapshot_date`` and uses only data available before that
date, so a single snapshot and a multi-snapshot backfill use the same code and number of shuffles.
"""
