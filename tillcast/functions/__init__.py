"""Column expressions for timestamps, string formats, forecast bounding boxes and calendar rules."""
