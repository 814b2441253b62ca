"""DataFrame transformations that process all merchants at once."""
