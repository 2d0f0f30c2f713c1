"""Estimate a product's price from its name, brand, type, material and measures.

A ridge regression on log price is fitted on the measures and the most frequent tokens. Each type, brand, material
and out-of-vocabulary word, regardless of cardinality, then gets an additive correction: the smoothed mean residual
of its products.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aislewright.frames import add, aggregate_by, listed, union
from aislewright.functions.expressions import quoted
from aislewright.learning.examples import with_train_test_split, words
from aislewright.operators.keyed import lookup
from aislewright.sources.models import Model, save_model
from aislewright.sources.scratch import materialize

log = logging.getLogger(__name__)

# Typical values for each measure and for the number before each unit in a name. Missing values are imputed with these.
TYPICAL_MEASURES = {
    "length_m": 1,
    "width_m": 0.3,
    "thickness_m": 0.05,
    "coverage_m2": 5,
    "volume_m3": 0.01,
    "weight_kg": 3,
    "pieces": 1,
}
TYPICAL_NAMED_SIZES = {
    "mm": 50,
    "m": 5,
    "kg": 10,
    "ltr": 3,
    "ml": 400,
    "pack": 100,
    "x": 50,
}
# Stored measures are often misparsed, so they are scaled down to make the ridge penalty shrink their effect more.
MEASURE_FEATURE_WEIGHT = 0.25

# Columns that get residual corrections, in fitting order.
CATEGORICAL_COLUMNS = ("product_type", "brand", "material")
# The regression's vocabulary size, and the passes used to fit the other words to its residuals (a few are enough).
COMMON_TOKENS, WORD_PASSES = 512, 2
# Pseudo-count that shrinks each coefficient and correction towards zero.
PRIOR_EXAMPLES = 2.5
# Log-price distance from the median at which a sample's weight is halved. Prices parsed in pence get almost no weight.
HALF_WEIGHT_DISTANCE = 2.5
# Estimates are clamped to the range of the store's price column.
LOWEST_PRICE, HIGHEST_PRICE = 0.0001, 1e13


def with_price_features(catalogue: DataFrame) -> DataFrame:
    """Add the model's features to the typed catalogue: ``tokens`` and the log-scaled sizes."""
    category_tokens = listed(
        f"concat('{column}:', lower({column}))" for column in CATEGORICAL_COLUMNS
    )
    text = "concat_ws(' ', name, product_type)"
    return add(
        catalogue,
        tokens=f"concat({words(text)}, array_compact(array({category_tokens})))",
        **_log_size_features(),
    )


def with_estimated_price(features_df: DataFrame, model: Model) -> DataFrame:
    """Add a finite, positive ``estimated_price`` to the output of ``with_price_features``."""
    price_expr = "exp(prediction + nvl(by_words, 0))"
    estimate_expr = f"round(greatest(least({price_expr}, {HIGHEST_PRICE}D), {LOWEST_PRICE}D), 4) AS estimated_price"
    predictions_df = model.pipeline.transform(features_df).select(
        *features_df.columns, "prediction"
    )
    for column in CATEGORICAL_COLUMNS:
        predictions_df = _apply_corrections(predictions_df, model.table, column)
    word_corrections_df = model.table.filter("field = 'word'").drop("field")
    predictions_df = predictions_df.join(
        _sum_word_corrections(_explode_tokens(features_df), word_corrections_df),
        "url",
        "left",
    )
    return predictions_df.selectExpr(*features_df.columns, estimate_expr)


def learn_prices(
    catalogue: DataFrame, model_path: str, common_tokens: int = COMMON_TOKENS
) -> DataFrame:
    """Fit on the 'train' split and estimate every product's price; estimates are null if there is no training data.

    With up to about 4,000 ``common_tokens``, the regression takes a single pass over the data. The model is saved
    with its median absolute log error on the 'test' split and that of a baseline predicting the median training price.
    """
    columns = ("url", "split", "price")
    features_df = with_price_features(with_train_test_split(catalogue, "price"))
    examples_df = materialize(
        features_df.selectExpr(
            *columns, *CATEGORICAL_COLUMNS, "tokens", *_log_size_features()
        )
    )
    train_df = examples_df.filter("split = 'train'")
    # Rounding leaves at most a few thousand distinct log prices, so the exact median needs little memory.
    train_stats = aggregate_by(
        train_df, [], size="count(*)", middle="median(round(ln(price), 2))"
    ).first()
    if not train_stats.size:
        return examples_df.selectExpr(*columns, "DOUBLE(NULL) AS estimated_price")
    model = _fit_model(train_df, train_stats, common_tokens)
    estimates_df = materialize(
        with_estimated_price(examples_df, model).selectExpr(*columns, "estimated_price")
    )
    metrics = aggregate_by(
        estimates_df.filter("split = 'test'"),
        [],
        test_rows="count(*)",
        error="approx_percentile(abs(ln(estimated_price) - ln(price)), 0.5)",
        plain_guess_error=f"approx_percentile(abs({train_stats.middle}D - ln(price)), 0.5)",
    ).first()
    log.info("price model: %s", metrics.asDict())
    save_model(catalogue.sparkSession, model_path, model, metrics.asDict())
    return estimates_df


def _fit_model(train_df: DataFrame, train_stats: Row, common_tokens: int) -> Model:
    token_counts_df = aggregate_by(
        train_df.selectExpr("explode(tokens) AS token"), ["token"], n="count(*)"
    )
    vocabulary = [
        row.token
        for row in token_counts_df.orderBy(F.desc("n"), "token").take(common_tokens)
    ]
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary or [""], inputCol="tokens", outputCol="common"
        ),
        VectorAssembler(
            inputCols=["common", *_log_size_features()], outputCol="features"
        ),
    ]
    weight_expr = (
        f"1 / (1 + pow((label - {train_stats.middle}D) / {HALF_WEIGHT_DISTANCE}D, 4))"
    )
    weighted_df = add(train_df, label="ln(price)", weight=weight_expr)
    ridge = LinearRegression(
        regParam=PRIOR_EXAMPLES / train_stats.size,
        standardization=False,
        weightCol="weight",
    )
    pipeline = PipelineModel(
        [*stages, ridge.fit(PipelineModel(stages).transform(weighted_df))]
    )

    vocabulary_expr = f"array({listed(map(quoted, vocabulary))})"
    predictions_df = pipeline.transform(weighted_df).withColumn(
        "tokens", F.expr(f"array_except(tokens, {vocabulary_expr})")
    )
    predictions_df = materialize(
        predictions_df.select(
            "url", *CATEGORICAL_COLUMNS, "tokens", "label", "weight", "prediction"
        )
    )
    correction_dfs = []
    mean_residual_expr = f"round(sum(weight * (label - prediction)) / (sum(weight) + {PRIOR_EXAMPLES}D), 9)"
    for column in CATEGORICAL_COLUMNS:
        category_df = add(
            predictions_df, field=quoted(column), value=f"lower({column})"
        ).filter("value IS NOT NULL")
        correction_dfs.append(
            materialize(
                aggregate_by(
                    category_df, ["field", "value"], correction=mean_residual_expr
                )
            )
        )
        predictions_df = _apply_corrections(predictions_df, correction_dfs[-1], column)
    return Model(
        union(
            [
                *correction_dfs,
                add(_fit_word_corrections(predictions_df), field="'word'"),
            ]
        ),
        pipeline,
    )


def _fit_word_corrections(predictions_df: DataFrame) -> DataFrame:
    """Fit all word corrections simultaneously, splitting each product's residual across its words to avoid overshooting."""
    words_df = materialize(
        _explode_tokens(predictions_df, "weight", "label - prediction AS error")
    )
    residuals_df = add(words_df, correction="0D")
    for passes_left in reversed(range(WORD_PASSES)):
        update_expr = f"sum(weight * (error + n_words * correction)) / (sum(weight * n_words) + {PRIOR_EXAMPLES}D)"
        corrections_df = materialize(
            aggregate_by(residuals_df, ["value"], correction=f"round({update_expr}, 9)")
        )
        if passes_left:
            residuals_df = lookup(words_df, corrections_df, ["value"], spread_by="url")
            residuals_df = residuals_df.withColumn(
                "error", F.expr("error - sum(correction) OVER (PARTITION BY url)")
            )
    return corrections_df


def _explode_tokens(products_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``tokens`` into one row per product and word, excluding categorical tokens."""
    words_df = add(
        products_df, own_words="filter(tokens, token -> NOT contains(token, ':'))"
    )
    return words_df.selectExpr(
        "url", *extra_cols, "size(own_words) AS n_words", "explode(own_words) AS value"
    )


def _sum_word_corrections(words_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        words_df, corrections_df, ["value"], spread_by="url", how="inner"
    )
    return aggregate_by(joined_df, ["url"], by_words="round(sum(correction), 9)")


def _apply_corrections(
    predictions_df: DataFrame, corrections_df: DataFrame, column: str
) -> DataFrame:
    column_corrections_df = corrections_df.filter(f"field = {quoted(column)}").select(
        "value", "correction"
    )
    joined_df = lookup(
        add(predictions_df, value=f"lower({column})"),
        column_corrections_df,
        ["value"],
        spread_by="url",
        costly=True,
    )
    return joined_df.withColumn(
        "prediction", F.expr("prediction + nvl(correction, 0)")
    ).drop("value", "correction")


def _log_size_features() -> dict[str, str]:
    def clipped_log_ratio(size: str, typical: float) -> str:
        return f"least(greatest(coalesce(ln({size} / {typical}D), 0), -5), 5)"

    def extract_size_from_name(unit: str) -> str:
        pattern = quoted(rf"(?i)\b([0-9]++(?:\.[0-9]++)?) ?{unit}\b")
        return f"try_cast(nullif(regexp_extract(name, {pattern}, 1), '') AS DOUBLE)"

    return {
        **{
            f"log_{name}": f"{MEASURE_FEATURE_WEIGHT}D * {clipped_log_ratio(name, size)}"
            for name, size in TYPICAL_MEASURES.items()
        },
        **{
            f"log_named_{unit}": clipped_log_ratio(extract_size_from_name(unit), size)
            for unit, size in TYPICAL_NAMED_SIZES.items()
        },
    }
