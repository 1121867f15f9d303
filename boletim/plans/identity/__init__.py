"""Jobs that identify which codes belong to the same school or school network."""
