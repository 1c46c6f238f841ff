"""Statistical models fitted on the silver tables."""
