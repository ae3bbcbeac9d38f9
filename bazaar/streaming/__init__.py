"""Structured Streaming jobs over the sensor drop folder."""
