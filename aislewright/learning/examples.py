"""Shared model utilities: train/test splitting and text tokenization."""

from pyspark.sql import DataFrame

from aislewright.frames import add

TEST_SPLIT_MODULUS = 5


def with_train_test_split(catalogue: DataFrame, label_col: str) -> DataFrame:
    """Add ``split``: 'unlabelled' where ``label_col`` is null, otherwise 'test' for every fifth id and 'train' for the rest."""
    return add(
        catalogue,
        split=f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END",
    )


def words(text: str) -> str:
    """Tokenize ``text`` into distinct lower-case words. Numbers become '0', so '750ml' and '250ml' are the same token."""
    normalized = rf"regexp_replace(lower(coalesce({text}, '')), r'[0-9][0-9.,]*', '0')"
    return rf"array_distinct(regexp_extract_all({normalized}, r'[\p{{L}}0]+', 0))"


def tagged(prefix: str, tokens: str) -> str:
    """Prefix each token with its source so that a model can weight the sources separately."""
    return f"transform({tokens}, token -> concat('{prefix}:', token))"
