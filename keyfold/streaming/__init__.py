"""Structured Streaming forms of the jobs: sources, idempotent sinks and
stateful processors."""
