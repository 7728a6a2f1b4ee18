"""Analyses of labelled hotel reviews.

Most take a *tokenized* table of ``(id, aspect, category, sentiment, tokens)``, built from raw
reviews by ``cleaning.tokenize_reviews`` or from the stored cleaned table by
``cleaning.tokenize_cleaned``. Ids and labels are matched exactly, and ties are broken in
ascending lexicographic order.
"""
