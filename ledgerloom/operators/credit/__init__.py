"""Credit portfolio risk analysis."""
