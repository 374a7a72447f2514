"""streaming of driftwood."""
