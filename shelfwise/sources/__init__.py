"""Readers and loaders: raw tables, landing files, database shards, sheet exports."""
