"""Jobs that load and rebuild the warehouse. Each is safe to rerun."""
