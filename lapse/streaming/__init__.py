"""Streaming jobs: running per-user payment counts from records that arrive over time."""
