"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job needs a dedicated output directory, which also stores its checkpoint.
"""
