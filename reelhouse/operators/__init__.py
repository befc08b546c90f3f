"""Generic DataFrame operators over caller-supplied columns, with no movie-specific logic."""
