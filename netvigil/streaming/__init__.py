"""Structured Streaming jobs: the batch operators applied per micro-batch with
checkpointed source progress and state, and idempotent per-batch sinks."""
