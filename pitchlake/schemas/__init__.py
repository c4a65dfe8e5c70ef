"""Explicit schemas for the input, landing and model tables. Schema inference is never used."""
