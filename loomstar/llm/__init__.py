"""Operations for preparing language-model training text: tokens, quality, duplicates, privacy."""
