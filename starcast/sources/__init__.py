"""Input readers and crash-safe table writers."""
