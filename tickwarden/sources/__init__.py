"""Data sources and storage: raw inputs, versioned tables and the data lake."""
