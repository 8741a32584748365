"""Declarative data quality checks, and audits for errors that those checks do not catch."""
