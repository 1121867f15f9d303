"""Ingestion jobs for archives, landing snapshots and snapshot version comparisons."""
