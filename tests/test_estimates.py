"""Accuracy tests for sketches, models and spec key suggestions."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from statistics import median

import pytest

from aislewright.frames import aggregate_by
from aislewright.learning import prices, product_types
from aislewright.learning.spec_keys import suggest_targets
from aislewright.operators import sketches, specs
from aislewright.operators.catalogue import to_typed_products
from aislewright.operators.identity import group_variant_families
from aislewright.plans import summaries
from aislewright.queries import records
from aislewright.sources.inputs import read_input
from aislewright.sources.models import load_model
from tests.helpers import make_df, collect_dicts, run_sql, collect_sorted_tuples


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def test_approx_distinct_link_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        "SELECT run_id, dept_id, count(DISTINCT link) n FROM listing_records GROUP BY CUBE (1, 2)",
        data_dir,
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            records.approx_distinct_products(spark, data_dir)
        )
    }
    assert estimates == pytest.approx(
        {(row["run_id"], row["dept_id"]): row["n"] for row in exact}, rel=0.05, abs=2
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark):
    prices_df = spark.range(60_000).selectExpr(
        "id AS detail_id",
        "STRING(INT(log2(id + 1))) AS product_type",
        "DOUBLE(pmod(hash(id), 9000) + 1) AS price_inc_vat",
    )
    prices_by_type = dict(
        collect_sorted_tuples(
            prices_df.groupBy("product_type").agg({"price_inc_vat": "collect_list"})
        )
    )
    for product_type, size, *quantiles in collect_sorted_tuples(
        sketches.estimate_price_quantiles(prices_df.union(prices_df))
    ):
        sorted_prices = sorted(prices_by_type.pop(product_type))
        assert size == len(sorted_prices) and set(quantiles) <= set(sorted_prices)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            tolerance = 0.01 * size + 1
            assert (
                bisect_left(sorted_prices, price) + 1 - tolerance
                <= probability * size
                <= bisect_right(sorted_prices, price) + tolerance
            )
    assert not prices_by_type


@pytest.mark.parametrize("stored", [0, 1, 24, 240, 50_000])
def test_url_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path, stored
):
    links = spark.range(stored + 20_000).selectExpr(
        "concat('https://shop.example/p/', id) AS link"
    )
    products = spark.range(stored).selectExpr(
        "concat('https://shop.example/p/', id) AS url"
    )
    summaries.save_url_bloom_filter(products, tmp_path)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * stored + 1024
    )
    confusion_matrix = Counter(
        (int(link.rpartition("/")[2]) < stored, might_contain)
        for link, might_contain in collect_sorted_tuples(
            summaries.probe_links(links, tmp_path)
        )
    )
    assert (
        confusion_matrix[True, True] == stored
        and confusion_matrix[False, False] >= 0.99 * 20_000
    )


@pytest.mark.parametrize(
    ("scale", "share_of_errors"), [("sf0.01", 0.6), ("sf0.1", 0.25)]
)
def test_type_model_beats_majority_class_baseline(
    spark, data_root, tmp_path, scale, share_of_errors
):
    catalogue = to_typed_products(read_input(spark, f"{data_root}/{scale}", "products"))
    rows = collect_dicts(product_types.learn_types(catalogue, tmp_path))
    ((majority_class, _),) = Counter(
        row["product_type"] for row in rows if row["split"] == "train"
    ).most_common(1)
    held_out = [row for row in rows if row["split"] == "test"]
    errors = sum(row["predicted_type"] != row["product_type"] for row in held_out)
    assert errors <= share_of_errors * sum(
        row["product_type"] != majority_class for row in held_out
    )

    model, report = load_model(spark, tmp_path)
    assert report["accuracy"] == pytest.approx(1 - errors / len(held_out))
    reloaded_predictions = collect_sorted_tuples(
        product_types.with_predicted_type(catalogue, model), "url", "predicted_type"
    )
    assert dict(reloaded_predictions) == {
        row["url"]: row["predicted_type"] for row in rows
    }


@pytest.mark.parametrize(("scale", "share_of_error"), [("sf0.01", 1), ("sf0.1", 0.5)])
def test_price_model_beats_median_baseline(
    spark, data_root, tmp_path, scale, share_of_error
):
    catalogue = to_typed_products(read_input(spark, f"{data_root}/{scale}", "products"))
    rows = collect_dicts(prices.learn_prices(catalogue, tmp_path))
    assert all(0 < row["estimated_price"] < math.inf for row in rows)
    baseline = median(float(row["price"]) for row in rows if row["split"] == "train")
    held_out = [
        (row["estimated_price"], float(row["price"]))
        for row in rows
        if row["split"] == "test"
    ]
    error = median(abs(math.log(estimate / price)) for estimate, price in held_out)
    assert error < share_of_error * median(
        abs(math.log(baseline / price)) for _, price in held_out
    )

    model, report = load_model(spark, tmp_path)
    assert report["error"] < report["plain_guess_error"]
    reloaded_predictions = collect_sorted_tuples(
        prices.with_estimated_price(prices.with_price_features(catalogue), model),
        "url",
        "estimated_price",
    )
    assert dict(reloaded_predictions) == {
        row["url"]: row["estimated_price"] for row in rows
    }


@pytest.mark.parametrize(
    ("learn", "label", "other", "result"),
    [
        (product_types.learn_types, "product_type", "'Other'", "predicted_type"),
        (prices.learn_prices, "price", "7", "estimated_price"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_root, tmp_path, learn, label, other, result
):
    catalogue = to_typed_products(read_input(spark, f"{data_root}/sf0.01", "products"))
    relabelled = catalogue.selectExpr(
        f"* EXCEPT ({label})", f"IF(id % 5 = 0, {other}, {label}) AS {label}"
    )
    assert collect_sorted_tuples(
        learn(catalogue, tmp_path), "url", result
    ) == collect_sorted_tuples(learn(relabelled, tmp_path), "url", result)


def make_synthetic_catalogue(spark, num_rows, num_types):
    """Build a catalogue in which each product's name and price depend only on its type."""
    type_token_expr = "translate(STRING(kind), '0123456789', 'bcdfghjklm')"
    products = spark.range(num_rows).selectExpr(
        f"id DIV {num_rows // num_types} AS kind", "id", "STRING(id) AS url"
    )
    products = products.selectExpr(
        "* EXCEPT (kind)",
        f"concat('Acme ', {type_token_expr}, ' tool') AS name",
        f"concat('Type ', {type_token_expr}) AS product_type",
        "'for every job' AS description",
        "CAST(exp(pmod(hash(kind), 500) / 100) AS DECIMAL(18, 4)) AS price",
    )
    return to_typed_products(products.to(make_df(spark, "products", []).schema))


def test_type_model_scales_to_20k_types_without_cross_join(
    spark, tmp_path, monkeypatch
):
    candidate_counts = []
    find_candidates = product_types._contenders
    monkeypatch.setattr(
        product_types,
        "_contenders",
        lambda *args: candidate_counts.append(find_candidates(*args).count())
        or find_candidates(*args),
    )
    product_types.learn_types(make_synthetic_catalogue(spark, 40_000, 20_000), tmp_path)
    model, report = load_model(spark, tmp_path)
    assert report["accuracy"] == 1 and candidate_counts == [20_000]
    assert model.table.filter("token = 'name:acme'").count() == 20_000


def test_type_model_learns_from_tokens_shared_by_thirty_types(spark, tmp_path):
    material, form = (
        f"translate(STRING({id_expr} % 30), '0123456789', 'bcdfghjklm')"
        for id_expr in ("id DIV 7", "id DIV 210")
    )
    name_expr = f"concat('a', {material}, ' compression e', {form})"
    products = spark.range(6300).selectExpr(
        "id",
        "STRING(id) AS url",
        f"{name_expr} AS name",
        f"{name_expr} AS product_type",
    )
    product_types.learn_types(
        to_typed_products(products.to(make_df(spark, "products", []).schema)), tmp_path
    )
    assert load_model(spark, tmp_path)[1]["accuracy"] == 1


def test_predicted_types_match_exhaustive_vote_aggregation(spark, data_root):
    catalogue = to_typed_products(read_input(spark, f"{data_root}/sf0.1", "products"))
    model = product_types.fit_type_model(
        catalogue.filter("product_type IS NOT NULL AND id % 2 = 0")
    )
    votes = product_types._explode_tokens(catalogue).join(model.table, "token")
    scores = aggregate_by(votes, ["url", "voted_type"], score="round(sum(vote), 12)")
    expected = aggregate_by(
        scores, ["url"], winner="min_by(voted_type, struct(-score, voted_type))"
    )
    predicted = product_types.with_predicted_type(catalogue, model)
    assert collect_sorted_tuples(
        predicted, "url", "predicted_type"
    ) == collect_sorted_tuples(expected)


def test_price_model_scales_to_5k_names_with_null_types(spark, tmp_path):
    catalogue = make_synthetic_catalogue(spark, 50_000, 5_000)
    prices.learn_prices(
        catalogue.selectExpr("* EXCEPT (product_type)", "STRING(NULL) AS product_type"),
        tmp_path,
    )
    _, report = load_model(spark, tmp_path)
    assert report["error"] < 0.4 * report["plain_guess_error"]


def test_price_model_scales_to_5k_types(spark, tmp_path):
    prices.learn_prices(make_synthetic_catalogue(spark, 50_000, 5_000), tmp_path)
    _, report = load_model(spark, tmp_path)
    assert report["error"] < 0.4 * report["plain_guess_error"]


def test_url_deduplication_keeps_lowest_id(spark):
    rows = [
        {"id": 9, "url": "a", "name": "later"},
        {"id": 2, "url": "a", "name": "first"},
    ]
    assert collect_sorted_tuples(
        to_typed_products(make_df(spark, "products", rows)), "name"
    ) == [("first",)]


def test_models_train_on_single_minimal_row(spark, tmp_path):
    rows = [
        {"id": 1, "url": "a", "price": Decimal(1), "product_type": "Nail"},
        {"id": 5, "url": "b", "volume_m3": "1e999"},
    ]
    catalogue = to_typed_products(make_df(spark, "products", rows))
    assert (
        collect_sorted_tuples(
            product_types.learn_types(catalogue, tmp_path / "types"), "predicted_type"
        )
        == [("Nail",)] * 2
    )
    assert (
        collect_sorted_tuples(
            prices.learn_prices(catalogue, tmp_path / "prices"), "estimated_price"
        )
        == [(1,)] * 2
    )


def test_suggestions_recover_masked_spec_key_mappings(spark, data_dir):
    masked_mappings = {
        "net weight": "weight",
        "construction material": "material",
        "pieces in pack/case": "pieces",
        "coverage area": "coverage",
        "product length": "length",
        "width (metric)": "width",
        "product thickness": "thickness",
    }
    mapped_specs = specs.route(read_input(spark, data_dir, "spec_rows"))
    masked_specs = mapped_specs.selectExpr(
        "* EXCEPT (target)",
        f"IF(spec_key IN {tuple(masked_mappings)}, 'unmapped', target) AS target",
    )
    suggested = dict(
        collect_sorted_tuples(
            suggest_targets(masked_specs), "spec_key", "suggested_target"
        )
    )
    assert {key: suggested[key] for key in masked_mappings} == masked_mappings


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggests_targets_for_synonyms_but_not_unrelated_keys(spark, data_root, scale):
    mapped_specs = specs.route(read_input(spark, f"{data_root}/{scale}", "spec_rows"))
    suggested = dict(
        collect_sorted_tuples(
            suggest_targets(mapped_specs), "spec_key", "suggested_target"
        )
    )
    synonyms = {
        "breadth": "width",
        "capacity": "volume",
        "mass": "weight",
        "made from": "material",
    }
    assert {key: suggested[key] for key in synonyms} == synonyms
    unrelated = (
        "brand",
        "colour",
        "guarantee",
        "model no",
        "finish",
        "rating",
        "grade",
        "class",
    )
    assert {target for key, target in suggested.items() if key.endswith(unrelated)} == {
        None
    }


def test_variant_families_group_variants_and_exclude_other_products(spark):
    products = [
        ("Acme V2 Wood Screws Red 4 x 50mm (200 Pack)", "8", "200", "1kg"),
        ("ACME V2  WOOD SCREWS 3.5x25MM Pack of 1,000 Mk2", "20", "1,000", "1kg"),
        ("Acme V2 Wood Screws", None, None, None),
        ("Acme V3 Wood Screws 4 x 50mm", "8", None, None),
        ("Other V2 Wood Screws Red 4 x 50mm", "8", None, None),
        ("Acme Sharp Sand 25kg", "5", "1", "25 kg"),
        ("Acme Sharp Sand Bulk Bag 800 kg", "80", "1", "800kg"),
        ("Acme Gloves Écru Size XL", "3", None, None),
        ("Acme Gloves Size 9", "3", None, None),
        *[(name, "3", "0", None) for name in ("Product", "Product", None, None)],
    ]
    columns = ("name", "price", "pieces_in_pack", "product_weight_kg")
    rows = [
        dict(zip(columns, row, strict=True))
        | {"url": chr(97 + i), "price": row[1] and Decimal(row[1])}
        for i, row in enumerate(products)
    ]
    families = group_variant_families(
        to_typed_products(make_df(spark, "products", rows))
    )
    actual = collect_sorted_tuples(
        families, "url", "family_url", "unit", "unit_price", "best_unit_price"
    )
    assert "".join(row[1] for row in actual) == "aaadeffhhjklm"
    assert (actual[0][2:], actual[5][2:]) == (("piece", 0.04, 0.02), ("kg", 0.2, 0.1))


def test_variant_families_split_on_model_leading_colour_brand_and_type(spark):
    products = [
        ("Acme Stone Cleaner", "Acme", None),
        ("Acme Chrome Cleaner", "Acme", None),
        ("Acme Cream Cleaner", "Acme", None),
        ("Acme 100 Drill", "Acme", "Drill"),
        ("Acme 900 Drill", "Acme", "Drill"),
        ("Shelf Bay 750 Red", "Acme", "Shelf"),
        ("Shelf Bay 900 Red", "Acme", "Shelf"),
        ("Sash Lock, Teal, 64 mm", "Acme", "Lock"),
        ("SASH LOCK 64MM\N{NO-BREAK SPACE}TEAL Mk2", "ACME", "Lock"),
        ("Sash Lock 76mm", None, None),
        ("Sash Lock 76mm", "Other", "Lock"),
        ("Sash Lock 76mm", "Acme", "Spare Key"),
    ]
    columns = ("url", "name", "brand", "product_type")
    rows = [
        dict(zip(columns, (chr(97 + i), *row), strict=True))
        for i, row in enumerate(products)
    ]
    families = group_variant_families(
        to_typed_products(make_df(spark, "products", rows))
    )
    assert (
        "".join(
            family for _, family in collect_sorted_tuples(families, "url", "family_url")
        )
        == "abcdefghhhkl"
    )
    assert collect_sorted_tuples(
        families.filter("is_relisting"), "url", "family_size", "n_variants"
    ) == [("i", 3, 2)]
