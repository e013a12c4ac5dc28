"""Structured Streaming jobs. Each resumes from its checkpoint, processes new data, and stops."""
