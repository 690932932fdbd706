"""Classifiers and the fitted preprocessing state that converts raw records into features."""
