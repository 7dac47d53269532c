"""Building and maintaining the raw, warehouse and gold layers."""
