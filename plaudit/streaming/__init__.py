"""Structured Streaming versions of the jobs: checkpointed, restartable, exactly-once sinks."""
