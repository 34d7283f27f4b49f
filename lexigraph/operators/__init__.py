"""DataFrame-to-DataFrame operators: words, patterns, pages, links, ranking, search, dumps."""
