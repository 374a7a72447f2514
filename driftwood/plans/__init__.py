"""plans of driftwood."""
