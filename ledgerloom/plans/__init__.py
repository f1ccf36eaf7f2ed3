"""Skew-resistant query patterns shared by the operators."""
