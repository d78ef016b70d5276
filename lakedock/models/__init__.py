"""Models trained on historical deliveries. Each is saved to a folder and loaded from there for inference."""
