"""Operators for preparing language-model training data: filtering, near-duplicate
detection, decontamination, personal data, mixing, formatting and scoring."""
