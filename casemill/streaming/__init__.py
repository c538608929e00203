"""Structured Streaming jobs. Each resumes from its checkpoint and applies a batch exactly once."""
