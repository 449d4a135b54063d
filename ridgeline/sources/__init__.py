"""Readers for files, tables, JDBC databases and message topics."""
