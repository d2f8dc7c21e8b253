"""What jobs need from their surroundings: a session, a file system and a shared work folder."""
