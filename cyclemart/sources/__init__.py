"""Declared schemas and readers for the source tables and the delivered CSV files."""
