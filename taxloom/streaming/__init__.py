"""Structured Streaming jobs that load rows and maintain counts as data arrives."""
