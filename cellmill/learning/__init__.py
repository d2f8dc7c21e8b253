"""Infer metadata missing from deliveries: a file's feed, its layout, or a flag value."""
