"""Data sources and storage: input schemas, staging tables, CSV files and persisted tables."""
