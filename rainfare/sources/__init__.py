"""Readers and writers for archive tables, text and record files, stored tables and databases."""
