"""Readers of the stored tables and of the raw scanner and request logs."""
