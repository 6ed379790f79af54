"""Readers for CSV exports and the extraction and validation steps."""
