"""Readers for landed tables and raw text folders."""
