"""Readers and writers for tables, CSV indexes, image stores, NPY files, models and HTTP sources."""
