"""Entity resolution for people and places."""
