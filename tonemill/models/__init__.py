"""Vocabularies, encoders and classifiers, and the distributed trainers that fit them."""
