"""Test helpers: synthetic inputs, simple but slow reference implementations, and assertions."""
