"""sources of clinspark."""
