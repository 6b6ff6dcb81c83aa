"""Readers and writers of raw inputs and exports."""
