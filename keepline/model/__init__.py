"""The boosted-tree churn model: training, storage, scoring and explanation."""
