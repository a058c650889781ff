"""Readers: the landed tables, CSV and JSON files, remote files and live HTTP."""
