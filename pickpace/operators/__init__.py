"""Skew-resistant DataFrame operators shared by the jobs. None requires all rows of a hot key in a single task."""
