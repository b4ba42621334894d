"""Structured Streaming jobs: the same operators on unbounded topics, with
checkpointed progress and idempotent sinks so that stops, restarts and
replayed micro-batches never count twice."""
