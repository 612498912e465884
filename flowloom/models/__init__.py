"""Models trained on actions and flows. Each is saved, reloaded and evaluated on held-out days."""
