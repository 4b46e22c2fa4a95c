"""Structured Streaming jobs: restartable, checkpointed, exactly-once sinks."""
