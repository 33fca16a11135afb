"""Fault-tolerant writers that are safe to rerun: versioned tables, run logs and saved models."""
