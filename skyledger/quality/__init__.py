"""Data quality checks for the attack register. They report issues and never modify the data."""
