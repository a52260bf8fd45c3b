"""Models trained on basket data. Each is represented as a table, so it scales with the data."""
