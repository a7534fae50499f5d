"""Fraud model training data, fitting, storage, scoring and retraining."""
