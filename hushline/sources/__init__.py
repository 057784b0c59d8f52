"""Input tables with declared schemas, text files as line tables, and WAV decoding."""
