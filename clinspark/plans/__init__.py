"""plans of clinspark."""
