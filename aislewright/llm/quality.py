"""Rule-based quality filtering: compute text metrics once, record one failure bit per rule, and filter on the bitmask.

The metrics and bitmask form the quality *ledger*. Once it is stored, new policies and ablations can be evaluated without
rescanning the text. Everything is implemented in Spark SQL.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from aislewright.frames import (
    add,
    add_columns_without_inlining,
    to_select_exprs,
    listed,
    sql,
)
from aislewright.functions.expressions import let, matching_condition_names, quoted

# Failure condition for each rule. A rule's position determines its bit, so new rules must be appended.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "small_vocabulary": "n_distinct_words * n_distinct_words < 2 * n_words",
}

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {
    1: ("too_short", "repeated_passages"),
    2: (
        "too_short",
        "repeated_passages",
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
        "small_vocabulary",
    ),
}
BASE_POLICY = min(POLICIES)
LATEST_POLICY = max(POLICIES)

_WINDOW_WORDS = 8


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Return doc_id, the text quality metrics and ``failure_bits`` for each row.

    Words are delimited by ASCII whitespace. The metrics are n_words, word_chars, n_symbols (``#*$%&|<>``), n_lines
    (non-blank lines), n_dup_lines (those that duplicate an earlier line), n_repeat_words (words covered by an 8-gram
    that occurs more than once), n_distinct_words, n_letters and n_capitals.

    A null text is treated as empty and fails ``too_short``. Long texts are not truncated. Rows are evaluated
    independently, so null ids and duplicates need no special handling. Extra columns are ignored, and empty input
    returns no rows.
    """
    return _with_quality_metrics(docs.select("doc_id", "text")).selectExpr(
        "row.doc_id", "* EXCEPT (row, is_measured)"
    )


def apply_policy(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (limited to the rules the policy enforces) and ``policy_version`` to a ledger."""
    reasons = matching_condition_names(
        {rule: fails_any_rule([rule]) for rule in POLICIES[version]}
    )
    policy_exprs = to_select_exprs(
        kept=f"NOT {fails_any_rule(POLICIES[version])}",
        failed_rules=reasons,
        policy_version=str(version),
    )
    return ledger.drop("kept", "failed_rules", "policy_version").selectExpr(
        "*", *policy_exprs
    )


def drop_low_quality(
    docs: DataFrame, version: int = LATEST_POLICY, among: str = "true"
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, preserving all input columns regardless of their names.

    Only rows matching the SQL predicate ``among`` are evaluated; all others pass through. Null and empty texts are
    dropped, long texts are not truncated, duplicates are evaluated independently, and empty input returns no rows.
    """
    return (
        _with_quality_metrics(docs, among)
        .filter(f"NOT (is_measured AND {fails_any_rule(POLICIES[version])})")
        .select("row.*")
    )


def rule_ablations(ledger: DataFrame) -> DataFrame:
    """Summarize the impact of each rule in each policy version. An empty ledger returns no rows.

    Return policy_version, rule, n_kept (rows passing the full policy), n_failed (rows failing the rule), n_regained
    (extra rows kept if the rule were removed) and implied_bits (the rules violated by every row that fails this one).
    """
    policy_rule_tuples = listed(
        f"({version}, '{rule}', {build_rule_mask(rules)}L, {build_rule_mask([rule])}L)"
        for version, rules in POLICIES.items()
        for rule in rules
    )
    return sql(
        f"""
        SELECT policy_version, rule,
            sum(IF(failure_bits & policy = 0, n, 0)) AS n_kept,
            sum(IF(failure_bits & bit <> 0, n, 0)) AS n_failed,
            sum(IF(failure_bits & policy = bit, n, 0)) AS n_regained,
            bit_and(failure_bits) FILTER (WHERE failure_bits & bit <> 0) AS implied_bits
        FROM (SELECT failure_bits, count(*) AS n FROM @ledger GROUP BY failure_bits)
        LATERAL VIEW inline(array({policy_rule_tuples})) AS policy_version, rule, policy, bit
        GROUP BY policy_version, rule
        """,
        ledger=ledger,
    )


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_any_rule(rules: Iterable[str]) -> str:
    """Return a SQL predicate that is true if a ledger row fails any of the given rules."""
    return f"(failure_bits & {build_rule_mask(rules)} <> 0)"


def _with_quality_metrics(docs: DataFrame, among: str = "true") -> DataFrame:
    """Return each input row as the struct ``row``, along with its quality metrics and failure bits."""
    texts = docs.selectExpr("struct(*) AS row", f"({among}) IS TRUE AS is_measured")
    texts = add(texts, text="IF(is_measured, nvl(row.text, ''), '')")
    tokenized = add_columns_without_inlining(
        texts,
        words=r"array_remove(split(text, '\\s+'), '')",
        lines=r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_chars("#*$%&|<>"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_distinct_words": "size(array_distinct(words))",
        "n_letters": _count_chars(r"\p{L}\p{M}"),
        "n_capitals": _count_chars(r"\p{Lu}"),
    }
    metrics = add_columns_without_inlining(
        tokenized,
        **{name: f"CAST({expr} AS BIGINT)" for name, expr in metric_exprs.items()},
    )
    bitmask_expr = " + ".join(
        f"IF({condition}, {build_rule_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return metrics.selectExpr(
        "row", "is_measured", *metric_exprs, f"{bitmask_expr} AS failure_bits"
    )


def _count_chars(char_class: str) -> str:
    return f"length(regexp_replace(text, {quoted(f'[^{char_class}]+')}, ''))"


def _count_repeated_words() -> str:
    """Return a SQL expression that counts the words covered by repeated n-grams.

    Most texts have no repeats, so a hash check serves as a fast path. Otherwise, sorting makes equal n-grams adjacent.
    """
    starts = f"sequence(1, size(words) - {_WINDOW_WORDS - 1})"
    ngram = f"slice(words, start, {_WINDOW_WORDS})"
    n_distinct_hashes = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({ngram}))))"
    )
    sorted_ngrams = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {ngram}) AS passage, start AS start)))"
    repeated_ngrams = "filter(sorted, (own, n) -> own.passage IN (get(sorted, n - 1).passage, get(sorted, n + 1).passage))"
    newly_covered = f"transform(found, (start, n) -> least({_WINDOW_WORDS}, start - get(found, n - 1)))"
    n_covered = let(
        "found",
        let("sorted", sorted_ngrams, f"sort_array({repeated_ngrams}.start)"),
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    return f"IF(size(words) <= {_WINDOW_WORDS} OR {n_distinct_hashes} = size(words) - {_WINDOW_WORDS - 1}, 0, {n_covered})"
