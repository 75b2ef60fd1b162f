"""Column expressions: text cleaning, word counts, dataset slugs and tokenising."""
