"""Patient identity resolution: registration history, duplicate detection and master IDs."""
