"""Step composition, per-key fan-out, column shaping and dataset operations."""
