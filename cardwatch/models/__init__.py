"""Scoring, segmentation and rule discovery models trained on transactions."""
