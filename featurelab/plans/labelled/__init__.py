"""Jobs that prepare training data from raw labelled rows."""
