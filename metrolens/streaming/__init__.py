"""Structured Streaming forms of the fact-mart and detection jobs."""
