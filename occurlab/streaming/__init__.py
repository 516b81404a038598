"""Structured Streaming jobs: the raw exports read as file streams, with checkpointed state,
and micro-batches written so that a replayed batch replaces its own output (exactly-once)."""
