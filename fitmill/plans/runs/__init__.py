"""Training run tracking: epoch logs, learning curves, best epochs, early stopping and parameters."""
