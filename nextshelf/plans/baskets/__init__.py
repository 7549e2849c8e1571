"""Market basket analysis jobs that relate products and customers through co-purchases."""
