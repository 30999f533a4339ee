"""Spark ML pipelines for gradient-boosted tree demand models."""
