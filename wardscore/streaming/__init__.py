"""Structured Streaming jobs that update stored tables as files, corrections and fact rows arrive."""
