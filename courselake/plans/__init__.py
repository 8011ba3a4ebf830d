"""Batch jobs that ingest the catalogue from its source endpoints and publish it as tables."""
