"""Batch jobs that move data from the landing folder through bronze and silver to gold."""
