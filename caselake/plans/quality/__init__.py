"""Data quality checks and audits of layer contents, dropped records and row fan-out."""
