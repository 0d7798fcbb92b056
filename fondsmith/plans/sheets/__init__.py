"""Ingestion and pre-run validation of edit sheets."""
