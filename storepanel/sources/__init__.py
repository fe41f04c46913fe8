"""Readers for input tables and delivered CSV files, and writers for results."""
