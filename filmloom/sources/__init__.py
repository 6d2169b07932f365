"""Readers for landed API pages, title dumps and listing polls, and for archived source tables."""
