"""Readers: raw log text, tables of lines and the stored result tables."""
