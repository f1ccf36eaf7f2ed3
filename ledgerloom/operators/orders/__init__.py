"""Validation, changes and reports for orders."""
