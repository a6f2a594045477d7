"""Readers and writers for input tables, CSV downloads, feature files, stored outputs and metadata."""
