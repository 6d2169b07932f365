"""Load jobs that merge landed source data into the keyed movie and title tables."""
