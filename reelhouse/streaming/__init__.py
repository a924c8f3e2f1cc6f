"""Structured Streaming jobs over the payment stream and the rental change feed."""
