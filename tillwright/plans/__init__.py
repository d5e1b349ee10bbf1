"""Batch jobs that validate their inputs, run the operators and publish tables."""
