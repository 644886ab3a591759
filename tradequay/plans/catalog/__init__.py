"""Categories, products, store listings and the product search index."""
