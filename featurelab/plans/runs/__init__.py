"""Jobs that evaluate, gate and compare training runs."""
