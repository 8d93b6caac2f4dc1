"""Parsers that convert captured payloads into raw rows, shared by batch and streaming jobs."""
