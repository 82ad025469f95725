"""Streaming jobs: reports kept current as documents and feed pages arrive."""
