"""Jobs that load, merge and maintain the tables supporting the refresh pipeline."""
