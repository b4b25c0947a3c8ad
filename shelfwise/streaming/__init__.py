"""Structured Streaming jobs: raw auto-load and continuously maintained reports."""
