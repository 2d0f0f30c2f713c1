"""Number the rows of each group in id order, using rank queries on bitmaps instead of sorting the rows.

A group's ids are bits in 64-bit words, and 64 words form a container, as in Roaring bitmaps (Chambi et al., 2016).
Only non-zero words are stored, and the ``occupied`` mask identifies them. A directory of cumulative popcounts gives the
row count before each container and each word, so a row's position takes two lookups and one popcount (Jacobson, 1989).
"""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by
from aislewright.llm.steps import written
from aislewright.operators.keyed import lookup, with_running_aggregates


def build_id_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate the ``id`` column into one bitmap per ``part``, and return its containers with their rank directory.

    Each task pre-aggregates its own bits, and a container holds at most 4,096 ids, so no part or id is too large.
    A bit only records presence, so each word also stores its number of duplicate ids in ``repeats``.
    """
    bit_positions = df.selectExpr(
        "part",
        "id >> 12 AS container",
        "INT(id >> 6 & 63) AS word",
        "INT(id & 63) AS bit",
    )
    words = aggregate_by(
        bit_positions,
        ["part", "container", "word"],
        bits="bit_or(1L << bit)",
        n="count(*)",
    )
    containers = aggregate_by(
        words,
        ["part", "container"],
        occupied="bit_or(1L << word)",
        words="sort_array(collect_list(struct(word, bits, n - bit_count(bits) AS repeats)))",
    )
    prefix_sum_expr = (
        "array_append(sums, element_at(sums, -1) + bit_count(word.bits) + word.repeats)"
    )
    containers = written(
        add(
            containers,
            directory=f"aggregate(words, array(0L), (sums, word) -> {prefix_sum_expr})",
        )
    )
    containers = add(containers, size="element_at(directory, -1)")
    part_sizes = aggregate_by(containers, ["part"], width="sum(size)")
    with_offsets = with_running_aggregates(
        containers, ["part"], ["container"], sums={"before": "size"}
    )
    return written(
        lookup(with_offsets, part_sizes, ["part"], spread_by="container", how="inner")
    )


def with_positions(
    df: DataFrame, bitmaps: DataFrame, tiebreakers: list[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its ``part``, and the part's row count as ``width``.

    ``bitmaps`` is the output of ``build_id_bitmaps`` for the same rows. Only rows in a word with a duplicate id are
    sorted, by id and ``tiebreakers``, which together must identify them uniquely.
    """
    joined = lookup(
        add(df, container="id >> 12"),
        bitmaps,
        ["part", "container"],
        _salt(bitmaps, tiebreakers),
        "inner",
    )
    ranked = add(
        joined,
        nth_word=_count_bits_below("occupied", "id >> 6"),
        word_start="before + directory[nth_word]",
        position=f"word_start + {_count_bits_below('words[nth_word].bits', 'id')}",
        is_tied="words[nth_word].repeats > 0",
    ).select(*df.columns, "width", "position", "word_start", "is_tied")
    ranked = written(ranked)
    tied = with_running_aggregates(
        ranked.filter("is_tied"),
        ["part", "word_start"],
        ["id", *tiebreakers],
        sums={"offset": "1"},
    )
    output_columns = [*df.columns, "width"]
    return (
        ranked.filter("NOT is_tied")
        .select(*output_columns, "position")
        .union(tied.selectExpr(*output_columns, "word_start + offset"))
    )


def _count_bits_below(bits: str, bit_index: str) -> str:
    return f"bit_count({bits} & ~(-1L << INT({bit_index} & 63)))"


def _salt(bitmaps: DataFrame, tiebreakers: list[str]) -> str:
    """Build the join salt. Containers are replicated per salt value, so use only as many as the largest one needs."""
    max_container_size = bitmaps.selectExpr("nvl(max(size), 1)").first()[0]
    return f"pmod(xxhash64({', '.join(tiebreakers)}), {-(-max_container_size // 4096)})"
