"""Scans: landed response pages, wide CSV exchange lines and the Parquet tables."""
