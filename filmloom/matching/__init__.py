"""Entity resolution between titles and movies, beyond exact string matching."""
