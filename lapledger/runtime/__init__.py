"""What jobs need from their surroundings: the session, shared storage and scratch space."""
