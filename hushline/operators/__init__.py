"""DataFrame-to-DataFrame operators: readings, framing, ordered positions, spectra, examples, labels, signals and models."""
