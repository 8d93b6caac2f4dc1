"""Warehouse models: staging, daily metrics, the star schema and dashboard queries."""
