"""Readers with explicit schemas for tables, flat files and incoming archives."""
