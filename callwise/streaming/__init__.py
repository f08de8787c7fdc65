"""Structured Streaming jobs over the call-record feed."""
