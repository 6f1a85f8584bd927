"""Spark jobs for click feature engineering and classifier training, evaluation and scoring."""

__version__ = "0.1.0"
