"""General-purpose DataFrame operators. None requires an entire group to fit in a single task."""
