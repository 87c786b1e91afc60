"""Declarative data quality checks, and audits for issues those checks cannot detect."""
