"""Whole jobs over table folders: each function takes a session and the tables folder."""
