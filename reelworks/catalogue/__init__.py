"""Film catalogue business rules as DataFrame transformations. Nothing in this package writes a table."""
