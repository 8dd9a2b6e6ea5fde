"""Prediction, ranking and estimation models built on the campaign data."""
