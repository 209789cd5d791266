"""Readers for input tables, CSV deliveries, logs and requests, and writers for job outputs."""
