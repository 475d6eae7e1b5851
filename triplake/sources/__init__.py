"""Inputs: service feeds, the raw layer, landing requests and documentation rows."""
