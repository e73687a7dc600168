"""Readers for raw logs and tables, and writers for results."""
