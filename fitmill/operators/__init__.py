"""Reusable, storage-agnostic DataFrame operators."""
