"""Checks whose thresholds are learned from data instead of being declared."""
