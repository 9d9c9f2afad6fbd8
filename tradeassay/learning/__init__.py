"""Fraud classifiers: features, splits, training, evaluation and model persistence."""
