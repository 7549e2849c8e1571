"""Data layers for the sales map."""
