"""Structured Streaming jobs. Each stores its tables and checkpoint under one folder and can be stopped at any time."""
