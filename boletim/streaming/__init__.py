"""Streaming jobs that keep tables and metrics up to date as files and corrections arrive."""
