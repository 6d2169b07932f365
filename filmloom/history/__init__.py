"""SCD Type 2 history for movies and models: snapshots, point-in-time queries and repair."""
