"""Structured Streaming versions of the payment models."""
