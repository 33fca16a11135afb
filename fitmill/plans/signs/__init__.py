"""Hand-sign image classification: ingestion, augmentation, training and evaluation."""
