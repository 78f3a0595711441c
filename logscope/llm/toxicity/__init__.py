"""Score toxicity with a weighted finite-state grammar of abusive clauses."""
