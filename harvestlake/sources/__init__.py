"""Readers and writers of the layers and of the landing zone."""
