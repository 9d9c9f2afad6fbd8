"""Readers for landed tables, delivered CSV files and external API responses."""
