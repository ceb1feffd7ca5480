"""Decode a MIDI library, split songs into 16-bar segments, and interpolate two segments into a new piece."""
