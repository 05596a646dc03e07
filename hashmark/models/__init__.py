"""Ratings, statistical estimates and machine learning models."""
