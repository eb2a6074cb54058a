"""Readers for landed files and tables, and report sinks."""
