"""Readers and writers: typed tables, extract lines, extracts, CSV and partitions."""
