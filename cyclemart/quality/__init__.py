"""Data quality: declarative source tests and detail reports on their failures."""
