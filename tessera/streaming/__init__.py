"""Structured Streaming jobs over the purchase, labelled-point and phrase feeds."""
