"""Exploratory analysis, text preprocessing and disaster classification for short posts."""
