"""A clinical lakehouse on Spark: ingest, clean, validate, model and analyse patients, encounters and observations."""

__version__ = "0.1.0"
