"""Jobs and reports on the click log."""
