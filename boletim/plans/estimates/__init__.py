"""Estimation jobs based on sketches, sampling and machine learning models."""
