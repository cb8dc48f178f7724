"""Structured Streaming jobs. Each processes all available files, then stops."""
