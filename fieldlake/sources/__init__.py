"""Readers for landed exports, spreadsheet files, code lists, column maps and rule sheets."""
