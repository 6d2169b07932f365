"""End-to-end jobs that orchestrate loads, models, checks and snapshots, plus recovery drills."""
