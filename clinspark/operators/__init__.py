"""operators of clinspark."""
