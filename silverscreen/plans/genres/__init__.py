"""Jobs that normalise the genre lists nested in movie documents."""
