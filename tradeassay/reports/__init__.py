"""Datasets for the dashboard and the run reports."""
