"""Entity resolution for brands, products and tags."""
