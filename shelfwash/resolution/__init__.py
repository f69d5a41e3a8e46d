"""Entity resolution for authors, places and works."""
