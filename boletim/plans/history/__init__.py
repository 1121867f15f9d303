"""Jobs that apply corrections and track school history."""
