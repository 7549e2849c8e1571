"""Jobs that audit the input data and suggestion quality of a refresh."""
