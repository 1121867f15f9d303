"""Jobs that replay recorded input through the streaming pipelines in `boletim.streaming`."""
