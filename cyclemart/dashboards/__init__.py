"""Semantic layer over the subscription mart, and tiles for the overview and risk dashboards."""
