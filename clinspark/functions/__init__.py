"""functions of clinspark."""
