"""Jobs that fit, compare and register models."""
