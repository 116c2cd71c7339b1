"""Operations for preparing text corpora: extraction, tokens, quality, duplicates and mixing."""
