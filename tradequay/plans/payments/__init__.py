"""Payments and wallet top-ups."""
