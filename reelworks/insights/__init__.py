"""Analyses of the relationships between popularity, genre and revenue."""
