"""Structured Streaming jobs of the ball-by-ball delivery feed."""
