"""Find exact and near-duplicate documents."""
