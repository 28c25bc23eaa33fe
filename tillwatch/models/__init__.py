"""Fraud classifier: training datasets, model training, model selection, explainability and versioning."""
