"""Batch scoring of requests and samples with saved and registered models."""
