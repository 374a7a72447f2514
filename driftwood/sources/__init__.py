"""sources of driftwood."""
