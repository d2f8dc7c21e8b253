"""Wiki edit history dumps, where each revision is one record of labelled lines."""
