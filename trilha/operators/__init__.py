"""Generic DataFrame operators: standardisation, target matching, analytics, quality, events."""
