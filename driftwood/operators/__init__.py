"""operators of driftwood."""
