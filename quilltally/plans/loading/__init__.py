"""Ingest the platform's tables into the reporting store and validate the loaded data."""
