"""Structured Streaming jobs that incrementally update warehouse tables as payloads and trades arrive."""
