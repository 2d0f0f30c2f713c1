"""Predict a product's type by weighted voting over the tokens of its name and description.

The model is a table of (token, type, vote), so it scales to any number of types and tokens. Scoring uses every vote
but avoids a cross join of products and types: only types with a strong vote from the product's tokens are candidates.
"""

import logging

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, listed, sql
from aislewright.learning.examples import tagged, with_train_test_split, words
from aislewright.operators.keyed import lookup
from aislewright.sources.models import Model, save_model
from aislewright.sources.scratch import materialize

log = logging.getLogger(__name__)

# Weights for name unigrams, name bigrams and description unigrams.
TOKEN_WEIGHTS = {"name": 2, "pair": 0.5, "text": 1}

# Added to every product. Its vote of 0 selects the most frequent type when all other tokens are out of vocabulary.
_FALLBACK_TOKEN = "''"


def fit_type_model(train_df: DataFrame) -> Model:
    """Fit the model on typed catalogue rows that have a ``product_type``."""
    counts_df = materialize(
        aggregate_by(_explode_tokens(train_df), ["token", "product_type"], n="count(*)")
    )
    weight_cases = " ".join(
        f"WHEN startswith(token, '{prefix}:') THEN {weight}D"
        for prefix, weight in TOKEN_WEIGHTS.items()
    )
    votes = sql(
        f"""
        SELECT token, product_type AS voted_type, CASE {weight_cases} END * pow(n / (total + 1), 2) AS vote
        FROM @shares WHERE token <> {_FALLBACK_TOKEN}
        UNION ALL
        SELECT token, min_by(product_type, struct(-n, product_type)), 0D
        FROM @counts WHERE token = {_FALLBACK_TOKEN} GROUP BY token
        """,
        shares=lookup(
            counts_df,
            aggregate_by(counts_df, ["token"], total="sum(n)"),
            ["token"],
            spread_by="product_type",
        ),
        counts=counts_df,
    )
    return Model(materialize(votes))


def with_predicted_type(catalogue: DataFrame, model: Model) -> DataFrame:
    """Add ``predicted_type`` to the typed catalogue: the highest-scoring type, or null if the model is empty."""
    votes = add(model.table, weakness=_vote_magnitude_bucket("vote"))
    top_votes_df = materialize(
        aggregate_by(votes, ["token"], top="max(struct(vote, voted_type))")
    )
    known_tokens_df = lookup(
        _explode_tokens(catalogue).select("url", "token"),
        top_votes_df,
        ["token"],
        spread_by="url",
        how="inner",
    )
    # Hash each product's known tokens so that identical sets are scored once. This matters when all tokens are frequent.
    known_tokens_df = materialize(
        add(known_tokens_df, wording="bit_xor(xxhash64(token)) OVER (PARTITION BY url)")
    )
    tokens = known_tokens_df.drop("url").distinct()
    candidate_votes_df = tokens.select("wording", "token").join(
        _contenders(tokens, votes), "wording"
    )
    candidate_votes_df = lookup(
        candidate_votes_df,
        votes,
        ["token", "voted_type"],
        spread_by="wording",
        how="inner",
        costly=True,
    )
    scores_df = aggregate_by(
        candidate_votes_df, ["wording", "voted_type"], score="round(sum(vote), 12)"
    )
    best_types_df = aggregate_by(
        scores_df,
        ["wording"],
        predicted_type="min_by(voted_type, struct(-score, voted_type))",
    )
    best_types_df = lookup(
        known_tokens_df.filter(f"token = {_FALLBACK_TOKEN}"),
        materialize(best_types_df),
        ["wording"],
        spread_by="url",
    )
    predictions_df = catalogue.join(
        best_types_df.select("url", "predicted_type"), "url", "left"
    )
    return predictions_df.select(*catalogue.columns, "predicted_type")


def learn_types(catalogue: DataFrame, model_path: str) -> DataFrame:
    """Fit on the 'train' split and predict every product's type.

    The model is saved with its accuracy on the 'test' split and that of a majority-class baseline.
    """
    examples_df = with_train_test_split(
        catalogue.selectExpr("id", "url", "name", "description", "product_type"),
        "product_type",
    )
    examples_df = materialize(examples_df)
    model = fit_type_model(examples_df.filter("split = 'train'"))
    predictions_df = with_predicted_type(examples_df, model).selectExpr(
        "url", "split", "product_type", "predicted_type"
    )
    predictions_df = materialize(predictions_df)
    metrics = sql(
        f"""
        SELECT count(*) AS test_rows, avg(INT(predicted_type = product_type)) AS accuracy,
            avg(INT(product_type = (SELECT max(voted_type) FROM @votes WHERE token = {_FALLBACK_TOKEN})))
                AS plain_guess_accuracy
        FROM @predictions WHERE split = 'test'
        """,
        predictions=predictions_df,
        votes=model.table,
    ).first()
    log.info("product type model: %s", metrics.asDict())
    save_model(catalogue.sparkSession, model_path, model, metrics.asDict())
    return predictions_df


def _contenders(tokens: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the candidate types for each token set, identified by its ``wording`` hash.

    The tokens' top votes give a lower bound on the best score. Votes too weak to total a quarter of that bound (the
    ``slack``) are skipped, so any type that trails the best partial score by more than the slack can be safely pruned.
    """
    strong_buckets_df = sql(
        f"""
        SELECT wording, token, slack, explode(sequence({_vote_magnitude_bucket("top.vote")}, weakest)) AS weakness
        FROM (
            SELECT *, {_vote_magnitude_bucket("slack / n_tokens")} AS weakest
            FROM (
                SELECT *, max(reached) OVER product / 4 AS slack, count(*) OVER product AS n_tokens
                FROM (SELECT *, sum(top.vote) OVER (PARTITION BY wording, top.voted_type) AS reached FROM @tokens)
                WINDOW product AS (PARTITION BY wording)))
        WHERE {_vote_magnitude_bucket("top.vote")} <= weakest
        """,
        tokens=tokens,
    )
    strong_votes_df = lookup(
        strong_buckets_df,
        votes,
        ["token", "weakness"],
        spread_by="wording",
        how="inner",
        costly=True,
    )
    scores_df = aggregate_by(
        strong_votes_df,
        ["wording", "voted_type"],
        score="sum(vote)",
        slack="max(slack)",
    )
    scores_df = add(scores_df, best="max(score) OVER (PARTITION BY wording)")
    return scores_df.filter("score + slack >= best").select("wording", "voted_type")


def _vote_magnitude_bucket(vote: str) -> str:
    """Bucket a vote by order of magnitude, giving a join key that selects only a token's strong votes."""
    return f"nvl(INT(floor(-log(4, {vote}))), 64)"


def _explode_tokens(catalogue: DataFrame) -> DataFrame:
    """Return one row per product and ``token``."""
    bigrams = "array_compact(transform(name_words, (word, n) -> concat(word, ' ', get(name_words, n + 1))))"
    tokens = [
        tagged("name", "name_words"),
        tagged("pair", bigrams),
        tagged("text", words("description")),
    ]
    tokenized_df = add(catalogue, name_words=words("name"))
    return tokenized_df.selectExpr(
        "*", f"explode(concat({listed(tokens)}, array({_FALLBACK_TOKEN}))) AS token"
    )
