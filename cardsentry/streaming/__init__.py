"""Structured Streaming jobs that incrementally update warehouse tables as drop files arrive."""
