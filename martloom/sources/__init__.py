"""Readers for the shop's operational tables and for document files."""
