"""Structured Streaming consumers of the event topic."""
