"""Reports over assignments, flows, actions and collected events."""
