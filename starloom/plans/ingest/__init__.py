"""Ingestion of landed files into the staging table: parsing, profiling, loading, staging and merging."""
