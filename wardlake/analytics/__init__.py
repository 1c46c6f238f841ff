"""Clinical and operational reports over the silver tables."""
