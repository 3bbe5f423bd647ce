"""DataFrame operators shared by the jobs. All avoid concentrating a skewed key in a single task."""
