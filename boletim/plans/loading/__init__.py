"""Jobs that load, reload and reset the warehouse."""
