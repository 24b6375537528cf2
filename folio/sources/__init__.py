"""Readers for the landing tables, with declared schemas."""
