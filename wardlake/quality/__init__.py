"""Data quality: expectation suites, profiles, quarantines and integrity checks."""
