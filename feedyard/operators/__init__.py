"""DataFrame operators: response guard, keyed merges, surrogate ids, checks, layout."""
