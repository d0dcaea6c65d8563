"""Structured Streaming versions of the funnel and sales marts."""
