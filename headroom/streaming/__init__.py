"""Structured Streaming jobs that incrementally update tables as report files arrive."""
