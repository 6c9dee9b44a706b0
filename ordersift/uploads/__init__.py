"""Inspect the headers, malformed lines and column types of uploaded CSV files.

This package operates on a DataFrame of lines (``object_key``, ``line_no``, ``line_text``), as read from a folder by
``ordersift.sources.csv_files.read_lines``. A single job handles any number of files and layouts.
"""
