"""Models: the staging join of movies and titles, and the six tables that are built on it."""
