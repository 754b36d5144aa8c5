"""Readers and writers at the edges of the flows: landed tables, CSV landing
files, relational extracts, high-water marks and the lake's Parquet layers."""
