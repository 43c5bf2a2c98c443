"""Jobs that write stored tables. Each is safe to interrupt at any point and rerun."""
