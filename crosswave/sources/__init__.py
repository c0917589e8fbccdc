"""Readers and writers for raw deliveries, partitioned datasets, CSV tables and SAS files."""
