"""Risk model inputs, training and validation, plus auxiliary models."""
