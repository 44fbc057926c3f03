"""Scalar and aggregate column helpers. All use built-in Spark functions; none depends on the session time zone."""
