"""Spark ML models used by the labelling and market analysis jobs."""
