"""Staging layer: cast, clean and deduplicate source data to one row per version."""
