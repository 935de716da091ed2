"""Graph features derived from transfers between addresses."""
