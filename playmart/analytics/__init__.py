"""Listening analytics for songs, artists, users and sessions."""
