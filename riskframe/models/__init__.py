"""Classifier training, tuning and explainability.

Every model here is a Spark ML transformer that adds `probability` (double, for class 1) and `prediction` (int) columns.
"""
