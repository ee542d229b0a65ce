"""Listening-history analytics and group playlists on Apache Spark."""
