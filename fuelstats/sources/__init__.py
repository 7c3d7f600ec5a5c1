"""Readers and writers for the formats and tables that the jobs use."""
