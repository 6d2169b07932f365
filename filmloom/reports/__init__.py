"""Dashboard reports that supplement the six models."""
