"""Operators Spark lacks as one call, composed from DataFrame primitives."""
