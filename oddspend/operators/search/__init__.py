"""Nearest-neighbour and radius joins between tables of vectors."""
