"""Structured Streaming jobs: continuous scoring, review lines and running verdict counts."""
