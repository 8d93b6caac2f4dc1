"""Intraday tick analytics and daily coin analytics."""
