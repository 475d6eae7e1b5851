"""Outputs: catalog tables with partition overwrite, evolution and comments."""
