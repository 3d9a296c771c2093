"""Declared schemas, readers and writers of tables and files."""
