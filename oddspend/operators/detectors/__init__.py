"""Anomaly detectors over tables of vectors."""
