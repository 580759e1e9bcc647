"""Structured Streaming jobs that incrementally update warehouse tables and handle out-of-order data."""
