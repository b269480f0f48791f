"""Reports on the wide table."""
