"""Models fitted with MLlib: churn classifiers and customer segments."""
