"""Runnable jobs: each reads the library tables from a folder and returns a DataFrame."""
