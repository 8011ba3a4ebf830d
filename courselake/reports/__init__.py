"""Analytical reports on the course catalogue."""
