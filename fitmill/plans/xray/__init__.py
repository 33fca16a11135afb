"""Chest X-ray pipelines: from the image store to labelled tables, a trained model and predictions."""
