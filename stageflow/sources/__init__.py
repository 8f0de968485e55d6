"""Readers and writers for the warehouse, workbooks, directory listings, CSV files and databases."""
