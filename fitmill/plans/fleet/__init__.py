"""Car breakdown prediction: ingestion, data profiling and a boosted classifier."""
