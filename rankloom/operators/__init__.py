"""DataFrame transformations for rating preparation, scoring, evaluation and ranking."""
