"""Settings shared by all experiments."""

SEED = 127
BATCH_SIZE = 512
