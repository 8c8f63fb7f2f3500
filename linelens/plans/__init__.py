"""Runnable jobs: read landing tables from a folder, ingest, and summarise."""
