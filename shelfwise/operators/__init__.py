"""Reusable table operators: deduplication, upserts, checks, layout, runs."""
