"""Streaming jobs that process files as they arrive and resume from the last checkpoint."""
