"""Readers and writers for Parquet tables, CSV deliveries, reports and saved models."""
