"""Scoring, segmentation and forecasting models with distributed features, training and scoring."""
