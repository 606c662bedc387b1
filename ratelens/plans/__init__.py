"""Composed reports rolled up from one additive segment cube."""
