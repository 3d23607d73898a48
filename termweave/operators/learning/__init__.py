"""Models trained on document vectors and term sequences."""
