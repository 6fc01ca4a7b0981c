"""Readers and writers for CSV extracts, landing directories, lake layers and the catalog."""
