"""Structured Streaming jobs: intake with quarantine and deduplication, resumable counts."""
