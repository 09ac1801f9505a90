"""Model training, persistence and inference. Row-level data stays on the executors throughout."""
