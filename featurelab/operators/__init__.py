"""Reusable DataFrame transformations, parameterized by column name and robust to key skew."""
