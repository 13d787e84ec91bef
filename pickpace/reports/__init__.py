"""Published reports, their upstream feeds and their supporting detail listings."""
