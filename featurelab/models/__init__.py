"""Classifiers: distributed training, scoring and model tracking."""
