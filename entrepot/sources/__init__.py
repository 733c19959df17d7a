"""Readers for release folders, single files and stored datasets."""
