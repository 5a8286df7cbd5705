"""Readers and writers: tables, text and CSV files, result lines and updatable tables."""
