"""Operators that prepare large text and vector collections for language-model training."""
