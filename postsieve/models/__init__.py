"""Spark ML models trained on stored bounces."""
