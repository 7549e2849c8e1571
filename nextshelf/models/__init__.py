"""Models trained on purchases and offers."""
