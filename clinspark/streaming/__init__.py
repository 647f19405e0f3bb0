"""streaming of clinspark."""
