"""Readers and writers for article archives, thesauri, vocabularies, corpora and wiki exports."""
