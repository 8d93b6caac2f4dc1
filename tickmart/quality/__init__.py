"""Declarative data quality checks on the models, and audits of upstream feeds and raw tables."""
