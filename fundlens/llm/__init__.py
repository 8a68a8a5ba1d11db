"""Text preprocessing for language model training, from web archives to packed token sequences."""
