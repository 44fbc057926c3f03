"""Payment, subscription and churn analytics for a pharmacy's providers, built on Spark."""

__version__ = "0.1.0"
