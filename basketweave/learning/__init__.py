"""Models trained on purchases and picks, each with a baseline to evaluate it against."""
