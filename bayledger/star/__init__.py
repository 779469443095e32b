"""Build and validate the star schema's zone dimension and fact table from raw data."""
