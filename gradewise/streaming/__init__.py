"""Structured Streaming jobs: incremental ingest, live counts, consensus and leaderboard."""
