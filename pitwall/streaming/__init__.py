"""Structured Streaming jobs over arriving lap, pit-stop and feed files."""
