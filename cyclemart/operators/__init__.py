"""Domain-independent DataFrame operators.

Each operator returns exact results and keeps its tasks small even under heavy key skew.
"""
