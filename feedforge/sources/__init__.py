"""Readers: named tables, raw payload archives and per-format parsers."""
