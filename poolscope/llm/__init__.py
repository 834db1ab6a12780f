"""Operators for preparing text corpora and their vectors for model training."""
