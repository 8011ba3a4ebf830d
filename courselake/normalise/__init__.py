"""Flatten landed JSON responses into rows of raw string columns."""
