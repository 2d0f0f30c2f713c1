"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text, using a suffix automaton
that takes one step per byte. Cross entropy is estimated as the phrase count times the logarithm of the reference
length, divided by the text length in bytes. The language with the lowest cross entropy is predicted.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewright.frames import aggregate_by, sql
from aislewright.llm.batches import from_blobs, rebatch, ranges, run_start_mask
from aislewright.llm.steps import written

_PASSAGE_CHARS = 128
# Downsample to about this many rows per requested passage during the scan, before the shuffle.
_ROWS_PER_PASSAGE = 2
# Minimum target sample size, so that downsampling does not leave a language with no rows by chance.
_MIN_ROWS = 64
_SPACE_BYTE = ord(" ")
_ASCII_LETTER_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE_BYTE for b in range(256)], np.uint8
)


def learn_languages(
    labelled: DataFrame, passages: int = 512, max_passages: int = 2**17
) -> dict[str, str]:
    """Return a JSON-serializable mapping from each language in ``labelled`` (doc_id, text, lang) to its reference text.

    Up to ``passages`` documents per language are sampled by hash, and up to as many distinct 128-character passages
    are taken from them. The total is capped at ``max_passages``, split equally between languages, with priority given
    to the most frequent. This bounds the size of the model, which is collected and broadcast, at about 3 kB per passage.

    Rows with a null language or no letters are ignored, and empty input returns an empty dict.
    """
    labelled = labelled.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "CAST(lang AS STRING) AS lang"
    )
    labelled = labelled.filter(r"text RLIKE '\\p{L}'")
    lang_counts = aggregate_by(labelled, ["lang"], n_rows="count(*)")
    lang_counts = written(
        lang_counts.orderBy(F.desc("n_rows"), "lang").limit(max_passages)
    )
    if not (n_languages := lang_counts.count()):
        return {}
    passages = min(passages, max_passages // n_languages)
    stride = f"greatest(n_rows DIV {max(_ROWS_PER_PASSAGE * passages, _MIN_ROWS)}, 1)"
    # Sample round-robin from the middle outwards: take one passage from every document before taking a second from any.
    references = sql(
        f"""
        WITH drawn AS (
            SELECT /*+ BROADCAST(sizes) */ lang,
                regexp_extract_all(make_valid_utf8(text), '(?s).{{1,{_PASSAGE_CHARS}}}', 0) AS cuts,
                row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id, text)) AS n
            FROM @labelled JOIN @sizes sizes USING (lang)
            WHERE pmod(xxhash64(doc_id, text), {stride}) = 0),
        offered AS (
            SELECT lang, passage, min(abs(place - size(cuts) DIV 2)) AS turn
            FROM drawn LATERAL VIEW posexplode(cuts) AS place, passage
            WHERE n <= {passages}
            GROUP BY lang, passage)
        SELECT lang, array_join(sort_array(collect_list(passage)), ' ') AS reference
        FROM (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY turn, xxhash64(passage)) AS n FROM offered)
        WHERE n <= {passages}
        GROUP BY lang
        """,
        labelled=labelled,
        sizes=lang_counts,
    )
    return dict(sorted(references.collect()))


def identify_languages(docs: DataFrame, references: Mapping[str, str]) -> DataFrame:
    """Predict each row's language from its full text, returning doc_id, lang_pred, score and bits_per_byte.

    The score, from 0 to 1, is the predicted language's normalized weight, where each additional phrase halves a
    language's weight. Ties are broken by language name. Null texts and texts without letters get 'und' with score 0,
    as do all texts if there are no references. Rows are classified independently, extra columns are ignored, and empty
    input returns no rows.
    """
    automata = {
        lang: build_automaton(_normalize_texts(pa.array([references[lang]]))[0])
        for lang in sorted(references)
    }
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        {lang: tuple(automaton) for lang, automaton in automata.items()}
    )
    texts = docs.selectExpr(
        "doc_id", r"IF(text RLIKE '\\p{L}', make_valid_utf8(text), '') AS text"
    )
    prediction_schema = StructType.fromDDL(
        "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    )
    return texts.mapInArrow(
        partial(_identify_batches, automata=broadcast_automata),
        StructType([texts.schema["doc_id"], *prediction_schema]),
    )


class SuffixAutomaton(NamedTuple):
    """The transitions of a suffix automaton, whose paths from state 0 spell the substrings of a reference text."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    reference_bytes: int


def build_automaton(reference: np.ndarray) -> SuffixAutomaton:
    """Build the suffix automaton of a byte array using the online algorithm (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0
    for byte in reference.tolist():
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][byte]
        if depths[next_state] > depths[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            depths.append(depths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone = len(transitions) - 1
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte], state = clone, suffix_links[state]
    edges = [
        (source, byte, target)
        for source, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    sources, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
    return SuffixAutomaton(
        sources.copy(), symbols.astype(np.uint8), targets.copy(), len(reference)
    )


def count_phrases(
    automata: Iterable[SuffixAutomaton],
    content: np.ndarray,
    offsets: np.ndarray,
    stretch_bytes: int = 512,
) -> np.ndarray:
    """Count the longest-match phrases per automaton and text. An unknown byte counts as one phrase.

    Texts are split into chunks of ``stretch_bytes`` that are parsed in lockstep. Greedy parses converge quickly from
    any starting point, so a short warm-up almost always recovers the end state of the previous chunk. If it does not,
    the chunk is reparsed from that state. The result therefore does not depend on ``stretch_bytes``.
    """
    sizes = np.diff(offsets)
    text_indices, chunk_indices = ranges(
        np.zeros(len(sizes), np.int64), -(-sizes // stretch_bytes)
    )
    starts = offsets[text_indices] + chunk_indices * stretch_bytes
    is_continuation = chunk_indices > 0
    ends = np.minimum(starts + stretch_bytes, offsets[text_indices + 1])
    warmups = _ByteRanges(
        content, starts - is_continuation * (stretch_bytes // 8), starts
    )
    chunks = _ByteRanges(content, starts, ends)
    counts = []
    for automaton in automata:
        table, columns = _build_parsing_table(automaton)
        first_rows, _ = warmups.parse(table, columns, np.zeros(len(starts), np.int64))
        last_rows, phrases = chunks.parse(table, columns, first_rows)
        for n in np.flatnonzero(
            is_continuation & (first_rows != np.roll(last_rows, 1))
        ):
            while (
                n < len(starts)
                and is_continuation[n]
                and first_rows[n] != last_rows[n - 1]
            ):
                first_rows[n] = last_rows[n - 1]
                last_rows[n], phrases[n] = _parse_single_range(
                    table, columns[content[starts[n] : ends[n]]], first_rows[n]
                )
                n += 1
        counts.append(np.bincount(text_indices, phrases, minlength=len(sizes)))
    return np.array(counts, float).reshape(-1, len(sizes))


class _ByteRanges:
    """Byte ranges sorted longest first, so that each vectorized step reads the next byte of every unfinished range."""

    def __init__(self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self._order = np.argsort(starts - ends)
        starts, lengths = starts[self._order], (ends - starts)[self._order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        self._steps = [
            content[starts[:n] + step] for step, n in enumerate(active_counts)
        ]

    def parse(
        self, table: np.ndarray, columns: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse each range from its row of a ``_build_parsing_table`` table. Return final rows and new phrase counts."""
        rows, phrases = rows[self._order], np.zeros(len(rows), np.int64)
        for step in self._steps:
            entries = table.take(rows[: len(step)] + columns.take(step))
            phrases[: len(step)] += entries & 1
            rows[: len(step)] = entries >> 1
        inverse_order = np.argsort(self._order)
        return rows[inverse_order], phrases[inverse_order]


def _parse_single_range(
    table: np.ndarray, columns: np.ndarray, row: int
) -> tuple[int, int]:
    """Parse one range like ``_ByteRanges.parse``, given the table column of each of its bytes."""
    entries, phrases = memoryview(table), 0
    for column in columns.tolist():
        row, starts_phrase = divmod(entries[row + column], 2)
        phrases += starts_phrase
    return row, phrases


def _build_parsing_table(automaton: SuffixAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """Return a flattened transition table and the table column of each byte value.

    Each entry encodes the next row, with the lowest bit set if the byte starts a new phrase. Row 0 represents a phrase
    boundary, and state n maps to row n + 1.
    """
    in_alphabet = np.bincount(automaton.symbols, minlength=256) > 0
    columns = np.cumsum(in_alphabet) * in_alphabet
    width = in_alphabet.sum() + 1
    entries = 2 * width * (automaton.targets + 1)
    from_root = automaton.sources == 0
    new_phrase_row = np.ones(width, np.int32)
    new_phrase_row[columns[automaton.symbols[from_root]]] = entries[from_root] + 1
    table = np.tile(new_phrase_row, automaton.targets.max(initial=0) + 2)
    table[(automaton.sources + 1) * width + columns[automaton.symbols]] = entries
    return table, columns


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space. Return the bytes and offsets."""
    content, offsets = from_blobs(pc.utf8_lower(texts), np.uint8)
    content = _ASCII_LETTER_TABLE[content]
    is_extra_space = (content == _SPACE_BYTE) & ~run_start_mask(content)
    is_extra_space[offsets[offsets < len(content)]] = False
    return content[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _identify_batches(
    batches: Iterable[pa.RecordBatch], automata: Broadcast
) -> Iterator[pa.RecordBatch]:
    languages = pa.array([*automata.value, "und"])
    parsers = [SuffixAutomaton(*parts) for parts in automata.value.values()]
    # A phrase is encoded as either a position in the reference or one of 256 literal bytes.
    phrase_bits = np.log2([parser.reference_bytes + 256 for parser in parsers])
    for batch in rebatch(batches):
        content, offsets = _normalize_texts(batch["text"])
        sizes = np.diff(offsets)
        is_scorable = (sizes > 0) & bool(parsers)
        predictions = np.full(len(batch), len(parsers))
        scores = np.zeros(len(batch))
        entropies = np.zeros(len(batch))
        if is_scorable.any():
            bits = (
                count_phrases(parsers, content, offsets)[:, is_scorable]
                * phrase_bits[:, None]
            )
            min_bits = bits.min(axis=0)
            predictions[is_scorable], entropies[is_scorable] = (
                bits.argmin(axis=0),
                min_bits / sizes[is_scorable],
            )
            scores[is_scorable] = 1 / np.exp2(
                (min_bits - bits) / phrase_bits.mean()
            ).sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages.take(predictions),
                "score": scores,
                "bits_per_byte": pa.array(entropies, mask=~is_scorable),
            }
        )
