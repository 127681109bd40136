"""Readers with declared schemas and writers: tables, CSV, namespaces, safe publish."""
