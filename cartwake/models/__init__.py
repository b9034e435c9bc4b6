"""Models trained on past sends and candidates to predict who is profitable to message."""
