"""Uploaded CSV files with arbitrary schemas, stored as a table of uploads and a table of their data lines."""
