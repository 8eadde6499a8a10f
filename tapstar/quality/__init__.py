"""Data quality checks for each layer. They report findings instead of raising, so they never block a load."""
