"""Structured Streaming jobs that incrementally update tables as change files arrive."""
