"""Structured Streaming jobs that keep the savings summary current as claims arrive."""
