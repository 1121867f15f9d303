"""Jobs that build the star schema and its published metrics."""
