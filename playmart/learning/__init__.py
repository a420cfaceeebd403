"""Models trained on listening history: recommendations, song embeddings, user outcomes, segments and a forecast."""
