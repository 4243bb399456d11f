"""Readers and writers of the Bronze tables and of upload files."""
