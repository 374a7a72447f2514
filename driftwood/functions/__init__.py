"""functions of driftwood."""
