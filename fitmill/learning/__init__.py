"""Distributed model training and scoring."""
