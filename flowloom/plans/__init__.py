"""Jobs that read inputs, run operators, write outputs and track their progress."""
