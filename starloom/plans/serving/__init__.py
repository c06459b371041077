"""Serving layer: four aggregates of the fact table, and the refresh that validates and publishes them."""
