"""Fraud analysis over payments."""
