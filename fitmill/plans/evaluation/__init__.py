"""Evaluation metrics per run, epoch and phase, computed from logged model outputs."""
