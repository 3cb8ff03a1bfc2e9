"""Declared schemas, stored tables and the file formats that jobs read and write."""
