"""Structured Streaming jobs: landing documents as they arrive, and state kept current."""
