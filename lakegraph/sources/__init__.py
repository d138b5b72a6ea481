"""Readers for the raw investment tables, landed HTML files and stored tables."""
