"""DataFrame operators: frames, bars, indicators, peaks, screens and ranking."""
