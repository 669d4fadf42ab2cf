"""Readers for tables, text files, whole files and JSON lines."""
