"""Readers and decoders for broker, event-hub and landing-file input."""
