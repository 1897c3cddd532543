"""Readers for archived tables, landing directories, CDC topics and source databases."""
