"""Refresh pipeline: stage purchases, compute and validate suggestions, and publish the views."""
