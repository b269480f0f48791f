"""Warehouse layer definitions and the jobs that load, refresh and validate them."""
