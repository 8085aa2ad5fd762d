"""Readers for landing tables, text formats and saved models."""
