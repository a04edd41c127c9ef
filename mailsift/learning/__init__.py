"""Models for classifying mail, identifying job domains in offers and matching candidates."""
