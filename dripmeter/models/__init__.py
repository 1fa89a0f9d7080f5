"""Prediction, segmentation and estimation models trained on the event history."""
