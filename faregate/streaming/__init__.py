"""Structured Streaming jobs: the event feed and continuous gate settlement."""
