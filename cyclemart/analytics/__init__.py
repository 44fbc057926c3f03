"""Analytics built on the marts: churn models, segmentation, cohorts, entity resolution and approximate aggregates."""
