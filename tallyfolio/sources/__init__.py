"""Readers for the raw tables, the CSV trade inbox and the landed JSON responses."""
