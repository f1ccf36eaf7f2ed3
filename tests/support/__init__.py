"""Test table builders, pure-Python reference models and assertion helpers."""
