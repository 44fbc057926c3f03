"""Data marts: fact and dimension tables for dashboards, reports and features."""
